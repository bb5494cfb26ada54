WITH sums AS (
    SELECT store_id, year, product_id, product_name, sum(quantity)::BIGINT AS units_sold,
           sum(sales_amount) AS net_revenue, sum(profit) AS net_profit
    FROM net_lines
    WHERE sales_amount + profit IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, 'top' AS side, rank() OVER (PARTITION BY store_id, year ORDER BY -net_profit) AS place
    FROM sums
    UNION ALL
    SELECT *, 'bottom', rank() OVER (PARTITION BY store_id, year ORDER BY net_profit) FROM sums
)
SELECT store_id, year, side, product_id, product_name, place::INT AS profit_rank, units_sold,
       net_revenue, net_profit
FROM ranked
WHERE place <= 5
