SELECT count(DISTINCT order_id) AS order_ids,
       count(DISTINCT order_id) FILTER (uses > 1) AS colliding_order_ids,
       count(*) AS total_lines, count(*) FILTER (uses > 1) AS colliding_lines,
       100 * colliding_order_ids / nullif(order_ids, 0) AS colliding_pct,
       sum(sales_amount) FILTER (is_net_revenue) / count(DISTINCT order_id) FILTER (is_net_revenue)
           AS aov_by_order_id,
       sum(sales_amount) FILTER (is_net_revenue) / count(DISTINCT order_key) FILTER (is_net_revenue)
           AS aov_by_customer_day,
       100 * (aov_by_order_id / nullif(aov_by_customer_day, 0) - 1) AS aov_inflation_pct
FROM (SELECT *, count(DISTINCT order_key) OVER (PARTITION BY order_id) AS uses FROM star_rows)
