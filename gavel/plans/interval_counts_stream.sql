-- Processed events per 120-second window holding any.
SELECT to_timestamp(s / 1000) AS window_start, to_timestamp((s + 120000) / 1000) AS window_end, count(*) AS rows
FROM (SELECT processing_time - (((processing_time % 120000) + 120000) % 120000) AS s FROM raw_events)
GROUP BY s
