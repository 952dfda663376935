-- Export interval of each distinct processing time taken as an execution time.
SELECT execution_ms,
       execution_ms - execution_ms % 60000 AS interval_start,
       execution_ms - execution_ms % 60000 + 120000 AS interval_end,
       'data/' || strftime(epoch_ms(execution_ms), '%Y%m%d') || '-events_interval-'
         || CAST(execution_ms - execution_ms % 60000 AS VARCHAR) AS interval_key
FROM (SELECT DISTINCT processing_time AS execution_ms FROM raw_events)
