-- Every auction beside each combination of its arbitration and transport rows.
SELECT a.id AS auction_id,
       arb.* EXCLUDE (auction_id),
       tr.* EXCLUDE (auction_id)
FROM auctions a
LEFT JOIN arbs arb ON arb.auction_id = a.id
LEFT JOIN transportation tr ON tr.auction_id = a.id
