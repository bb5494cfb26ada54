SELECT year_month, count(*) AS transactions,
       count(*) FILTER (discount_percentage >= 20) AS deep_transactions,
       count(DISTINCT order_key) AS orders,
       count(DISTINCT order_key) FILTER (discount_percentage >= 20) AS deep_orders,
       100 * deep_transactions / transactions AS deep_transaction_pct,
       100 * deep_orders / orders AS deep_order_pct
FROM net_lines
GROUP BY year_month
