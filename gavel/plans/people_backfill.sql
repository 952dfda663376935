-- Every profile record of the week span as an exported record with its interval.
SELECT distinct_id,
       strftime(epoch_ms(last_seen), '%Y-%m-%dT%H:%M:%S.%g') || ' America/New_York' AS last_seen,
       properties,
       strftime(epoch_ms(time), '%Y-%m-%dT%H:%M:%S.%g') || ' America/New_York' AS time,
       labels,
       time - (time - 1793145600000) % 120000 AS interval_start
FROM people WHERE time >= 1793145600000 AND time < 1793750400000
