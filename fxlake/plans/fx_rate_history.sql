-- Rate history: positive numeric rates of successful documents, latest fetch per key.
WITH docs AS (
  SELECT doc_id, fetched_at, body
  FROM rate_docs
  WHERE http_status = 200 AND json_valid(body)
),
objects AS (
  SELECT doc_id, fetched_at,
         json_extract_string(body, '$.base') AS base_currency,
         TRY_CAST(json_extract_string(body, '$.date') AS DATE) AS rate_date,
         json_extract(body, '$.rates') AS rates
  FROM docs
  WHERE json_type(body) = 'OBJECT' AND json_type(body, '$.rates') = 'OBJECT'
),
entries AS (
  SELECT doc_id, fetched_at, base_currency, rate_date, rates,
         unnest(json_keys(rates)) AS target_currency,
         unnest(range(0, len(json_keys(rates)))) AS position
  FROM objects
),
candidates AS (
  SELECT rate_date, base_currency, target_currency, CAST(position AS INTEGER) AS position, fetched_at, doc_id,
         CAST(json_extract_string(rates, '$."' || target_currency || '"') AS DECIMAL(19, 10)) AS rate
  FROM entries
  WHERE json_type(rates, '$."' || target_currency || '"') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
)
SELECT rate_date, base_currency, target_currency,
       arg_max(rate, (fetched_at, doc_id)) AS rate,
       arg_max(position, (fetched_at, doc_id)) AS position
FROM candidates
WHERE rate > 0 AND rate_date IS NOT NULL AND base_currency IS NOT NULL
GROUP BY rate_date, base_currency, target_currency
