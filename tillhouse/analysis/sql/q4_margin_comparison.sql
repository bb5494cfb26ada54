SELECT year,
       sum(sales_amount) FILTER (month = 10) AS oct_revenue,
       sum(profit) FILTER (month = 10) AS oct_profit,
       100 * oct_profit / nullif(oct_revenue, 0) AS oct_margin_pct,
       avg(discount_percentage) FILTER (month = 10) AS oct_avg_discount,
       sum(sales_amount) FILTER (month > 10) / 2 AS peak_monthly_revenue,
       sum(profit) FILTER (month > 10) / 2 AS peak_monthly_profit,
       100 * peak_monthly_profit / nullif(peak_monthly_revenue, 0) AS peak_margin_pct,
       avg(discount_percentage) FILTER (month > 10) AS peak_avg_discount,
       100 * (peak_monthly_profit - oct_profit) / nullif(oct_profit, 0) AS profit_change_pct
FROM net_lines
WHERE month >= 10
GROUP BY year
