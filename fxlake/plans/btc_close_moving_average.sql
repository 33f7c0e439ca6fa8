-- Mean close over the seven calendar days ending on each close's date, over days with a close.
WITH closes AS (
{btc_closes}
)
SELECT currency, price_date,
       CAST(avg(price) OVER w AS DOUBLE) AS avg_7d,
       CAST(count(price) OVER w AS INTEGER) AS days_present
FROM closes
WINDOW w AS (PARTITION BY currency ORDER BY price_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
