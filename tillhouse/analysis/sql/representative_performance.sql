WITH sums AS (
    SELECT store_id, sales_representative, count(*) AS transactions,
           count(DISTINCT order_key) AS orders, sum(sales_amount) AS net_revenue,
           sum(profit) AS net_profit, avg(discount_percentage) AS avg_discount_pct,
           avg_discount_pct - any_value(store_discount) AS discount_vs_store,
           avg(100 * is_returned::INT) AS return_rate_pct
    FROM (SELECT *, avg(discount_percentage) OVER (PARTITION BY store_id) AS store_discount
          FROM net_lines)
    WHERE sales_representative IS NOT NULL
    GROUP BY store_id, sales_representative
)
SELECT *,
       if(net_profit IS NULL, NULL,
          rank() OVER (PARTITION BY store_id ORDER BY net_profit DESC NULLS LAST))::INT
              AS profit_rank
FROM sums
