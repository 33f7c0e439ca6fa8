-- Each base's rows on its greatest rate date.
WITH history AS (
{fx_rate_history}
)
SELECT h.rate_date, h.base_currency, h.target_currency, h.rate, h.position
FROM history h
JOIN (SELECT base_currency, max(rate_date) AS last_date FROM history GROUP BY base_currency) l
  ON l.base_currency = h.base_currency AND l.last_date = h.rate_date
