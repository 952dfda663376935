-- Auctions of the house dealer with their New York end reading.
SELECT id, vin, end_time, timezone('America/New_York', end_time) AS end_dt_est FROM auctions WHERE dealer_id = 4308
