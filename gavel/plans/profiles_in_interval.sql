-- Profile records whose time lies in one half-open interval of epoch ms.
SELECT distinct_id, time, last_seen, properties, labels
FROM people WHERE time >= 1793383200000 AND time < 1793383320000
