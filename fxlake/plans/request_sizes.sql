-- Trades asked for by each execution request (0 unless accepted).
SELECT request_id, requested_at, http_status,
  CASE
    WHEN http_status <> 202 THEN 0
    WHEN NOT json_valid(body) THEN 0
    WHEN json_type(body) <> 'OBJECT' THEN 0
    WHEN json_type(body, '$.trade_executions') IS NULL OR json_type(body, '$.trade_executions') = 'NULL' THEN 1
    WHEN json_type(body, '$.trade_executions') = 'VARCHAR' THEN
      CASE WHEN regexp_full_match(json_extract_string(body, '$.trade_executions'), '-?[0-9]+')
           THEN greatest(CAST(json_extract_string(body, '$.trade_executions') AS BIGINT), 0)
           ELSE 0 END
    WHEN json_type(body, '$.trade_executions') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN
      CASE WHEN CAST(json_extract_string(body, '$.trade_executions') AS DOUBLE) = 0 THEN 1
           WHEN CAST(json_extract_string(body, '$.trade_executions') AS DOUBLE)
                = floor(CAST(json_extract_string(body, '$.trade_executions') AS DOUBLE))
           THEN greatest(CAST(CAST(json_extract_string(body, '$.trade_executions') AS DOUBLE) AS BIGINT), 0)
           ELSE 0 END
    ELSE 0
  END AS n
FROM exec_requests
