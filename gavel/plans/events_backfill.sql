-- Every event processed in the week span, in its 120-second interval, with the interval's staging key.
SELECT insert_id, event, distinct_id, time, processing_time, properties, s AS interval_start,
       'data/' || strftime(epoch_ms(s), '%Y%m%d') || '-events_interval-' || CAST(s AS VARCHAR) AS interval_key
FROM (SELECT *, processing_time - (processing_time - 1793145600000) % 120000 AS s FROM raw_events
      WHERE processing_time >= 1793145600000 AND processing_time < 1793750400000)
