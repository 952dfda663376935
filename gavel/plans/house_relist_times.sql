-- Earliest New York end reading per vin among the house dealer's auctions.
SELECT vin, MIN(timezone('America/New_York', end_time)) AS relist_dt_est
FROM auctions WHERE dealer_id = 4308 GROUP BY vin
