-- Exported profile records of the intervals starting at 18:00 and 18:02 UTC on 2026-10-30.
SELECT distinct_id,
       strftime(epoch_ms(last_seen), '%Y-%m-%dT%H:%M:%S.%g') || ' America/New_York' AS last_seen,
       properties,
       strftime(epoch_ms(time), '%Y-%m-%dT%H:%M:%S.%g') || ' America/New_York' AS time,
       labels
FROM people WHERE time >= 1793383200000 AND time < 1793383440000
