-- The staged events of one export interval, as loaded back.
SELECT insert_id, event, distinct_id, time, processing_time, properties
FROM raw_events WHERE processing_time >= 1793383200000 AND processing_time < 1793383320000
