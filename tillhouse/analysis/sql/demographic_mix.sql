WITH sums AS (
    SELECT age_band, customer_gender, product_category, count(DISTINCT customer_id) AS customers,
           count(*) AS transactions, sum(sales_amount) AS net_revenue, sum(profit) AS net_profit
    FROM net_lines
    GROUP BY ALL
)
SELECT *,
       100 * net_revenue / nullif(sum(net_revenue) OVER (PARTITION BY age_band, customer_gender), 0)
           AS revenue_share_pct
FROM sums
