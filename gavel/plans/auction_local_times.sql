-- End and start instants of every auction as New York readings.
SELECT id AS auction_id, end_time,
       timezone('America/New_York', end_time) AS end_dt_est,
       timezone('America/New_York', start_time) AS start_dt_est,
       CAST(timezone('America/New_York', end_time) AS DATE) AS end_date_est
FROM auctions
