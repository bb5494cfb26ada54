SELECT sales_channel, weekday_num, hour(order_time::TIME)::INT AS hour, count(*) AS transactions,
       sum(sales_amount) AS net_revenue,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY sales_channel) AS channel_share_pct
FROM net_lines
GROUP BY sales_channel, weekday_num, hour
