WITH u AS (
  SELECT auction_id, arg_min(struct_pack(t := time), id).t AT TIME ZONE 'America/New_York' AS unwound_at
  FROM auction_status WHERE status_name LIKE '%unwound' GROUP BY auction_id),
s AS (
  SELECT date_trunc('month', end_time AT TIME ZONE 'America/New_York')::DATE AS sale_month, date_trunc('month', unwound_at)::DATE AS unwound_month
  FROM auctions LEFT JOIN u ON u.auction_id = id WHERE sold = 1 AND end_time IS NOT NULL),
cells AS (
  SELECT sale_month, unnest(range(0, 1 + greatest(0, coalesce(date_diff('month', sale_month, (SELECT max(unwound_month) FROM s)), 0)))) AS month_no
  FROM (SELECT DISTINCT sale_month FROM s))
SELECT c.sale_month, month_no, count(*) AS sold_auctions,
  count(*) FILTER (greatest(0, date_diff('month', s.sale_month, unwound_month)) = month_no AND unwound_month IS NOT NULL) AS unwound_auctions,
  count(*) FILTER (greatest(0, date_diff('month', s.sale_month, unwound_month)) <= month_no AND unwound_month IS NOT NULL) AS unwound_to_date,
  unwound_to_date / count(*) AS unwound_share
FROM cells c JOIN s USING (sale_month) GROUP BY c.sale_month, month_no
