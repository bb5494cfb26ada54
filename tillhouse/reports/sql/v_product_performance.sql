WITH sums AS (
    SELECT product_id, product_name, product_category, product_subcategory,
           sum(quantity)::BIGINT AS units_sold, sum(sales_amount) AS net_revenue,
           sum(profit) AS net_profit,
           round(try_cast(100 * net_profit / net_revenue AS DECIMAL(30, 9)), 2)
               AS profit_margin_pct,
           round(avg(discount_percentage)::DECIMAL(30, 9), 2) AS avg_discount_pct,
           round(avg(customer_rating)::DECIMAL(30, 9), 2) AS avg_rating
    FROM net_lines
    GROUP BY ALL
)
SELECT *,
       (rank() OVER (ORDER BY net_profit DESC NULLS FIRST))::INT AS profit_rank_desc,
       (rank() OVER (ORDER BY net_profit NULLS LAST))::INT AS profit_rank_asc,
       (rank() OVER (PARTITION BY product_category ORDER BY net_profit DESC NULLS FIRST))::INT
           AS rank_in_category
FROM sums
