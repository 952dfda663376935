-- Lowest unwind status id per auction.
SELECT auction_id, MIN(id) AS min_id FROM auction_status WHERE status_name LIKE '%unwound' GROUP BY auction_id
