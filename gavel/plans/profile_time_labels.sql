-- Profile times as zone-labelled and as UTC ISO text.
SELECT distinct_id, time,
       strftime(epoch_ms(time), '%Y-%m-%dT%H:%M:%S.%g') || ' America/New_York' AS time_labelled,
       strftime(epoch_ms(time), '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS time_utc
FROM people
