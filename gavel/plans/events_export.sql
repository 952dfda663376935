-- Events processed in the interval of 2026-10-30 18:00:28.123456 UTC.
SELECT insert_id, event, distinct_id, time, processing_time, properties, 1793383200000::BIGINT AS interval_start
FROM raw_events WHERE processing_time >= 1793383200000 AND processing_time < 1793383320000
