-- Every auction with the unit-sales budget rows of its New York end month.
SELECT a.id AS auction_id, a.y AS auction_year, a.m AS auction_month, k.budget_unit_sales
FROM (SELECT id, year(timezone('America/New_York', end_time))::BIGINT AS y,
             month(timezone('America/New_York', end_time))::BIGINT AS m FROM auctions) a
LEFT JOIN kpi_monthly_values k ON k.yr = a.y AND k.mo = a.m
