WITH a AS (SELECT DISTINCT * FROM arbs), t AS (SELECT DISTINCT * FROM transportation), p AS (
  SELECT title_sent_date AT TIME ZONE 'America/New_York' AS sent, title_received_date AT TIME ZONE 'America/New_York' AS received
  FROM (SELECT DISTINCT * FROM title) WHERE deleted = FALSE)
SELECT date AS work_date, work_day_value,
  (SELECT count(*) FROM a WHERE arb_open_dt_est < date + INTERVAL 1 DAY
     AND (arb_close_dt_est IS NULL OR arb_close_dt_est >= date + INTERVAL 1 DAY)) AS open_arbitrations,
  (SELECT count(*) FROM t WHERE created_dt_est < date + INTERVAL 1 DAY
     AND (delivered_dt_est IS NULL OR delivered_dt_est >= date + INTERVAL 1 DAY)) AS open_transports,
  (SELECT count(*) FROM p WHERE sent < date + INTERVAL 1 DAY
     AND (received IS NULL OR received >= date + INTERVAL 1 DAY)) AS titles_in_post
FROM working_day_counts
