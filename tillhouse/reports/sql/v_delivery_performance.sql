SELECT shipping_method, count(*) AS transactions,
       round(favg(delivery_days)::DECIMAL(30, 9), 2) AS avg_delivery_days,
       round(median(delivery_days)::DECIMAL(30, 9), 1) AS median_delivery_days,
       round(avg(100 * is_cancelled::INT)::DECIMAL(30, 9), 2) AS cancel_rate_pct,
       round(avg(if(is_net_revenue, 100 * is_returned::INT, NULL))::DECIMAL(30, 9), 2)
           AS return_rate_pct,
       round(avg(if(is_net_revenue, customer_rating, NULL))::DECIMAL(30, 9), 2) AS avg_rating
FROM fact_sales
GROUP BY ALL
