-- Events of the two export intervals starting at 18:00 and 18:02 UTC on 2026-10-30.
SELECT insert_id, event, distinct_id, time, processing_time, properties,
       processing_time - (processing_time - 1793383200000) % 120000 AS interval_start
FROM raw_events WHERE processing_time >= 1793383200000 AND processing_time < 1793383440000
