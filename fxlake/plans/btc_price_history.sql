-- EUR closes from 2025-02-01 to 2025-02-28 inclusive.
WITH closes AS (
{btc_closes}
)
SELECT price_date, price FROM closes
WHERE currency = 'EUR' AND price_date BETWEEN DATE '2025-02-01' AND DATE '2025-02-28'
