-- Events processed more than a day after their New York event time.
WITH e AS (
  SELECT *, processing_time - epoch_ms(least(timezone('America/New_York', epoch_ms(time)),
                 timezone('America/New_York', epoch_ms(time) - INTERVAL 1 HOUR) + INTERVAL 1 HOUR)) AS lateness_ms
  FROM raw_events)
SELECT insert_id, event, distinct_id, time, processing_time, lateness_ms,
       processing_time - (((processing_time - 1793145600000) % 120000) + 120000) % 120000 AS interval_start
FROM e WHERE lateness_ms > 86400000
