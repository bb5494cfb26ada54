SELECT promotion_code, year, min(full_date) AS first_used, max(full_date) AS last_used,
       count(DISTINCT order_key) AS orders, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (full_date = first_day) AS new_customers,
       sum(sales_amount) AS net_revenue, sum(profit) AS net_profit,
       round(sum(markdown), 2) AS markdown_given
FROM (SELECT *, min(full_date) OVER (PARTITION BY customer_id) AS first_day FROM net_lines)
WHERE promotion_code IS NOT NULL
GROUP BY ALL
