WITH both_sides AS (
    SELECT *, false AS is_after FROM fact_sales
    UNION ALL
    SELECT *, true FROM incremental_fact_refresh
)
SELECT year_month,
       ifnull(sum(sales_amount) FILTER (NOT is_after), 0) AS revenue_before,
       ifnull(sum(sales_amount) FILTER (is_after), 0) AS revenue_after,
       revenue_after - revenue_before AS revenue_change,
       ifnull(sum(profit) FILTER (NOT is_after), 0) AS profit_before,
       ifnull(sum(profit) FILTER (is_after), 0) AS profit_after,
       count(DISTINCT (customer_id, date_key)) FILTER (NOT is_after) AS orders_before,
       count(DISTINCT (customer_id, date_key)) FILTER (is_after) AS orders_after
FROM both_sides JOIN dim_date USING (date_key)
WHERE is_net_revenue
GROUP BY year_month
HAVING revenue_change <> 0 OR profit_before <> profit_after OR orders_before <> orders_after
