-- Offered load per UTC hour: requests, accepted, trades asked for, mean burst size.
WITH sized AS (
{request_sizes}
)
SELECT date_trunc('hour', timezone('UTC', requested_at)) AS hour_start,
       count(*) AS requests,
       count(*) FILTER (WHERE http_status = 202) AS accepted,
       CAST(sum(n) AS BIGINT) AS trades_requested,
       CASE WHEN count(*) FILTER (WHERE http_status = 202) > 0
            THEN sum(n) / count(*) FILTER (WHERE http_status = 202) END AS mean_size
FROM sized
GROUP BY 1
