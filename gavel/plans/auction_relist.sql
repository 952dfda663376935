-- Every auction with the house dealer's earliest end reading for the same vin.
SELECT a.id AS auction_id, a.vin, a.dealer_id, r.relist_dt_est
FROM auctions a
LEFT JOIN (SELECT vin, MIN(timezone('America/New_York', end_time)) AS relist_dt_est
           FROM auctions WHERE dealer_id = 4308 GROUP BY vin) r ON r.vin = a.vin
