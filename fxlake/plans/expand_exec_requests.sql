-- One row per requested trade, carrying the request size.
WITH sized AS (
{request_sizes}
)
SELECT request_id, CAST(trade_no AS BIGINT) AS trade_no, CAST(n AS BIGINT) AS total_trades
FROM sized, range(1, n + 1) AS r(trade_no)
WHERE n > 0
