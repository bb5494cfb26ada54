-- Quotients are doubles here. Nine places drop their noise before they are rounded to cents.
WITH months AS (
    SELECT month_start, year, month, year_month, sum(sales_amount) AS revenue,
           sum(profit) AS earned, count(DISTINCT order_key) AS orders, sum(quantity) AS units,
           count(DISTINCT customer_id) AS customers, row_number() OVER (ORDER BY month_start) AS n
    FROM net_lines
    GROUP BY month_start, year, month, year_month
)
SELECT m.month_start, m.year, m.month, m.year_month, m.revenue AS net_revenue,
       m.earned AS net_profit,
       round(try_cast(100 * m.earned / m.revenue AS DECIMAL(30, 9)), 2) AS profit_margin_pct,
       m.orders, m.units::BIGINT AS units_sold, m.customers AS active_customers,
       round((m.revenue / m.orders)::DECIMAL(30, 9), 2) AS avg_order_value,
       round(try_cast(100 * m.revenue / previous.revenue - 100 AS DECIMAL(30, 9)), 2)
           AS revenue_mom_pct,
       round(try_cast(100 * m.revenue / year_ago.revenue - 100 AS DECIMAL(30, 9)), 2)
           AS revenue_yoy_pct,
       (SELECT sum(revenue) FROM months WHERE year = m.year AND n <= m.n) AS revenue_ytd
FROM months m
LEFT JOIN months previous ON previous.n = m.n - 1
LEFT JOIN months year_ago ON year_ago.n = m.n - 12
