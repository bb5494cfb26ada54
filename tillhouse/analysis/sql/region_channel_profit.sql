WITH sums AS (
    SELECT country, region, sales_channel, count(DISTINCT order_key) AS orders,
           sum(sales_amount) AS net_revenue, sum(profit) AS net_profit,
           100 * net_profit / nullif(net_revenue, 0) AS margin_pct,
           avg(discount_percentage) AS avg_discount_pct, avg(delivery_days) AS avg_delivery_days
    FROM net_lines
    GROUP BY ALL
)
SELECT *,
       if(net_profit IS NULL, NULL, rank() OVER (ORDER BY net_profit DESC NULLS LAST))::INT
           AS profit_rank
FROM sums
