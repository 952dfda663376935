-- The lowest-id auction of the house dealer, or no row.
SELECT dealer_id, id AS auction_id, seller_dealership_name
FROM auctions WHERE dealer_id = 4308 ORDER BY id LIMIT 1
