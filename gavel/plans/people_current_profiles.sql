-- Highest-ranked profile record per user: time, then last_seen, then properties, nulls lowest.
SELECT distinct_id, time, last_seen, properties, labels FROM (
  SELECT *, row_number() OVER (PARTITION BY distinct_id
                               ORDER BY time DESC NULLS LAST, last_seen DESC NULLS LAST,
                                        properties DESC NULLS LAST, labels DESC NULLS LAST) AS r
  FROM people)
WHERE r = 1
