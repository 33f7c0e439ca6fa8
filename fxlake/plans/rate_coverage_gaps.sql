-- Weekdays between a base's first and last rate date on which it has no rate.
WITH history AS (
{fx_rate_history}
),
bounds AS (SELECT base_currency, min(rate_date) AS lo, max(rate_date) AS hi FROM history GROUP BY base_currency),
days AS (
  SELECT base_currency, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS missing_date FROM bounds
)
SELECT d.base_currency, d.missing_date
FROM days d
WHERE isodow(d.missing_date) <= 5
  AND NOT EXISTS (SELECT 1 FROM history h WHERE h.base_currency = d.base_currency AND h.rate_date = d.missing_date)
