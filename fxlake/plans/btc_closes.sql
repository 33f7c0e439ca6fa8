-- Daily bitcoin closes: numeric bpi entries of successful historical documents within the requested range, latest fetch per key.
WITH objects AS (
  SELECT doc_id, fetched_at, currency, range_start, range_end, json_extract(body, '$.bpi') AS bpi
  FROM btc_docs
  WHERE endpoint = 'historical' AND http_status = 200 AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND json_type(body, '$.bpi') = 'OBJECT'
),
entries AS (
  SELECT doc_id, fetched_at, currency, range_start, range_end, bpi, unnest(json_keys(bpi)) AS day_key
  FROM objects
),
candidates AS (
  SELECT TRY_CAST(day_key AS DATE) AS price_date, currency, fetched_at, doc_id, range_start, range_end,
         CAST(json_extract_string(bpi, '$."' || day_key || '"') AS DECIMAL(18, 4)) AS price
  FROM entries
  WHERE json_type(bpi, '$."' || day_key || '"') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND regexp_full_match(day_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT price_date, currency, arg_max(price, (fetched_at, doc_id)) AS price
FROM candidates
WHERE price_date BETWEEN range_start AND range_end
GROUP BY price_date, currency
