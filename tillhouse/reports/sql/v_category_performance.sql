WITH sums AS (
    SELECT product_category, product_subcategory, count(*) AS transactions,
           sum(quantity)::BIGINT AS units_sold, sum(sales_amount) AS net_revenue,
           sum(profit) AS net_profit
    FROM net_lines
    GROUP BY ALL
)
SELECT *,
       round(try_cast(100 * net_profit / net_revenue AS DECIMAL(30, 9)), 2) AS profit_margin_pct,
       round(try_cast(100 * net_profit / (SELECT sum(profit) FROM net_lines) AS DECIMAL(30, 9)), 2)
           AS share_of_total_profit_pct,
       (rank() OVER (ORDER BY net_profit DESC NULLS FIRST))::INT AS profit_rank
FROM sums
