-- Rows each feed loads per 120-second interval of the week span, zero included.
WITH grid AS (SELECT range AS interval_start FROM range(1793145600000, 1793750400000, 120000)),
ev AS (SELECT processing_time - (processing_time - 1793145600000) % 120000 AS s, count(*) AS n FROM raw_events
       WHERE processing_time >= 1793145600000 AND processing_time < 1793750400000 GROUP BY 1),
pp AS (SELECT time - (time - 1793145600000) % 120000 AS s, count(*) AS n FROM people
       WHERE time >= 1793145600000 AND time < 1793750400000 GROUP BY 1)
SELECT 'events' AS feed, g.interval_start, coalesce(ev.n, 0)::BIGINT AS rows FROM grid g LEFT JOIN ev ON ev.s = g.interval_start
UNION ALL
SELECT 'people', g.interval_start, coalesce(pp.n, 0)::BIGINT FROM grid g LEFT JOIN pp ON pp.s = g.interval_start
