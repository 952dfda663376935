-- Profiles updated in the interval of 2026-10-30 18:00:28.123456 UTC, as exported records.
SELECT distinct_id,
       strftime(epoch_ms(last_seen), '%Y-%m-%dT%H:%M:%S.%g') || ' America/New_York' AS last_seen,
       properties,
       strftime(epoch_ms(time), '%Y-%m-%dT%H:%M:%S.%g') || ' America/New_York' AS time,
       labels
FROM people WHERE time >= 1793383200000 AND time < 1793383320000
