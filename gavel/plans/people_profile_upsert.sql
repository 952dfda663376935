-- Current profile per user over the records of the week span.
SELECT distinct_id, time, last_seen, properties, labels FROM (
  SELECT *, row_number() OVER (PARTITION BY distinct_id
                               ORDER BY time DESC NULLS LAST, last_seen DESC NULLS LAST,
                                        properties DESC NULLS LAST, labels DESC NULLS LAST) AS r
  FROM people WHERE time >= 1793145600000 AND time < 1793750400000)
WHERE r = 1
