SELECT promotion_code, discount_percentage, count(*) AS transactions,
       sum(sales_amount) AS net_revenue, sum(profit) AS net_profit,
       count(*) FILTER (profit < 0.16 * sales_amount) AS breaches,
       round(sum(greatest(0.16 * sales_amount - profit, 0)), 2) AS shortfall,
       100 * net_profit / nullif(net_revenue, 0) AS margin_pct,
       100 * net_profit < 16 * net_revenue AS below_floor
FROM net_lines
WHERE sales_amount + profit IS NOT NULL
GROUP BY promotion_code, discount_percentage
