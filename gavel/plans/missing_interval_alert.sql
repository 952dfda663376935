-- Intervals of the week span in which no event was processed.
SELECT range AS interval_start, range + 120000 AS interval_end
FROM range(1793145600000, 1793750400000, 120000)
WHERE range NOT IN (SELECT processing_time - (processing_time - 1793145600000) % 120000 FROM raw_events
                    WHERE processing_time >= 1793145600000 AND processing_time < 1793750400000)
