-- Highest live title id per auction.
SELECT auction_id, MAX(id) AS max_id FROM title WHERE deleted = FALSE AND unwound = FALSE GROUP BY auction_id
