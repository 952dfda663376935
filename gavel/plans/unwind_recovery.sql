WITH u AS (
  SELECT auction_id, arg_min(struct_pack(t := time), id).t AS unwound_at
  FROM auction_status WHERE status_name LIKE '%unwound' GROUP BY auction_id),
pairs AS (
  SELECT a.id AS auction_id, unwound_at, r.id AS relist_auction_id, r.end_time AS relist_end_time,
         r.status AS relist_status, r.sold AS relist_sold,
         row_number() OVER (PARTITION BY a.id ORDER BY r.end_time, r.id) AS place
  FROM auctions a JOIN u ON u.auction_id = a.id
  LEFT JOIN auctions r ON r.dealer_id = 4308 AND r.vin = a.vin AND r.id <> a.id AND r.end_time > unwound_at)
SELECT * EXCLUDE place, (epoch_us(relist_end_time) - epoch_us(unwound_at)) / 3600000000.0 AS wait_hours
FROM pairs WHERE place = 1
