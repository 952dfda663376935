-- Five-minute windows starting every minute that hold three or more server errors.
WITH e AS (
  SELECT processing_time FROM raw_events
  WHERE event = 'api_error'
    AND json_type(properties, '$.status') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
    AND CAST(json_extract_string(properties, '$.status') AS DOUBLE) = 500),
w AS (
  SELECT processing_time - processing_time % 60000 - k * 60000 AS s
  FROM e, range(0, 5) t(k))
SELECT to_timestamp(s / 1000) AS window_start, to_timestamp((s + 300000) / 1000) AS window_end, count(*) AS errors
FROM w GROUP BY s HAVING count(*) >= 3
