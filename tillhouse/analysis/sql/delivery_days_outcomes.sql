SELECT shipping_method,
       CASE WHEN delivery_days > 10 THEN '11+'
            WHEN delivery_days > 5 THEN '6-10'
            WHEN delivery_days > 2 THEN '3-5'
            WHEN delivery_days > 0 THEN '1-2'
            WHEN delivery_days = 0 THEN '0'
            ELSE 'unknown' END AS lead_band,
       count(*) AS transactions, avg(100 * is_cancelled::INT) AS cancel_rate_pct,
       avg(100 * is_returned::INT) FILTER (is_net_revenue) AS return_rate_pct,
       count(customer_rating) FILTER (is_net_revenue) AS rated_lines,
       avg(customer_rating) FILTER (is_net_revenue) AS avg_rating
FROM fact_sales
GROUP BY ALL
