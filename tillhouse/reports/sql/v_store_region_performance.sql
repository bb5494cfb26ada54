WITH sums AS (
    SELECT store_id, store_name, country, region, city, count(DISTINCT order_key) AS orders,
           sum(sales_amount) AS net_revenue, sum(profit) AS net_profit,
           round(try_cast(100 * net_profit / net_revenue AS DECIMAL(30, 9)), 2)
               AS profit_margin_pct,
           round((net_revenue / orders)::DECIMAL(30, 9), 2) AS avg_order_value,
           round(favg(delivery_days)::DECIMAL(30, 9), 2) AS avg_delivery_days,
           round(avg(customer_rating)::DECIMAL(30, 9), 2) AS avg_rating
    FROM net_lines
    GROUP BY ALL
)
SELECT *,
       (rank() OVER (ORDER BY net_profit DESC NULLS FIRST))::INT AS profit_rank,
       (rank() OVER (PARTITION BY country ORDER BY net_profit DESC NULLS FIRST))::INT
           AS profit_rank_in_country
FROM sums
