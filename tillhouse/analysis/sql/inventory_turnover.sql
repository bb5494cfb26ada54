WITH sums AS (
    SELECT product_id, year_month, sum(quantity)::BIGINT AS units_sold,
           avg(inventory_level) AS avg_inventory,
           if(avg_inventory > 0, units_sold / avg_inventory, NULL) AS turnover,
           count(*) FILTER (discount_percentage >= 20) AS deep_lines
    FROM net_lines
    GROUP BY product_id, year_month
)
SELECT *,
       5 * (rank() OVER (PARTITION BY year_month ORDER BY units_sold DESC) - 1)
           < count(*) OVER (PARTITION BY year_month) AS is_fast_mover,
       is_fast_mover AND deep_lines > 0 AS needless_markdown
FROM sums
