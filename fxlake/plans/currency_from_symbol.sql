-- Currency code per symbol: the first currency in list order that uses the symbol.
SELECT symbol, arg_min(cc, ordinal) AS cc
FROM currencies
WHERE symbol IS NOT NULL
GROUP BY symbol
