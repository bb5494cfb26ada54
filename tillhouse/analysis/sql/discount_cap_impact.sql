SELECT year, cap, count(*) AS transactions,
       count(*) FILTER (discount_percentage > cap) AS capped_lines,
       sum(sales_amount) AS net_revenue, sum(profit) AS net_profit,
       sum(round(list_value * greatest(discount_percentage - cap, 0) * 0.01, 2)) AS profit_gain,
       100 * (net_profit + profit_gain) / nullif(net_revenue + profit_gain, 0) AS capped_margin_pct
FROM (SELECT *, unnest([10, 15]) AS cap FROM net_lines)
WHERE month > 10 AND sales_amount + profit IS NOT NULL AND NOT is_unresolved_amount
GROUP BY year, cap
