-- Requests, accepted requests and trades asked for per UTC request date.
WITH sized AS (
{request_sizes}
)
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS request_date,
       count(*) AS requests,
       count(*) FILTER (WHERE http_status = 202) AS accepted,
       CAST(sum(n) AS BIGINT) AS trades_requested
FROM sized
GROUP BY 1
