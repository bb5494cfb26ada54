SELECT store_id, order_date, count(*) AS transactions, ifnull(sum(sales_amount), 0) AS net_revenue,
       ifnull(sum(profit), 0) AS net_profit
FROM standing_feed_lines
WHERE store_id IS NOT NULL
GROUP BY ALL
