WITH baskets AS (
    SELECT year_month, sum(list_value) AS worth, sum(markdown) AS given
    FROM net_lines
    GROUP BY year_month, order_key
)
SELECT year_month, count(*) AS orders, count(*) FILTER (worth > 200) AS qualifying_orders,
       count(*) FILTER (worth > 175 AND worth <= 200) AS near_orders,
       (25 * qualifying_orders)::DECIMAL(24, 2) AS incentive_cost,
       round(sum(given), 2) AS markdown_cost, markdown_cost - incentive_cost AS saving
FROM baskets
GROUP BY year_month
