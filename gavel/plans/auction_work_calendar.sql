-- Every auction with the working-day values of its New York end date.
SELECT a.id AS auction_id, a.end_time, a.d AS auction_date_est, c.work_day_value, c.cumulative_work_days
FROM (SELECT *, CAST(timezone('America/New_York', end_time) AS DATE) AS d FROM auctions) a
LEFT JOIN working_day_counts c ON c.date = a.d
