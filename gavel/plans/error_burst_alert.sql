-- Server errors with three or more errors in the five minutes up to each.
WITH e AS (
  SELECT insert_id, distinct_id, processing_time FROM raw_events
  WHERE event = 'api_error'
    AND json_type(properties, '$.status') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
    AND CAST(json_extract_string(properties, '$.status') AS DOUBLE) = 500),
c AS (
  SELECT *, count(*) OVER (ORDER BY processing_time RANGE BETWEEN 300000 PRECEDING AND CURRENT ROW) AS errors_5m FROM e)
SELECT insert_id, distinct_id, processing_time, errors_5m FROM c WHERE errors_5m >= 3
