-- Every profile record as its five exported fields, times as zone-labelled text.
SELECT distinct_id,
       strftime(epoch_ms(last_seen), '%Y-%m-%dT%H:%M:%S.%g') || ' America/New_York' AS last_seen,
       properties,
       strftime(epoch_ms(time), '%Y-%m-%dT%H:%M:%S.%g') || ' America/New_York' AS time,
       labels
FROM people
