SELECT calendar.*, count(transaction_id) AS transactions, count(DISTINCT customer_id) AS orders,
       ifnull(sum(sales_amount), 0) AS net_revenue, ifnull(sum(profit), 0) AS net_profit
FROM dim_date calendar LEFT JOIN net_lines USING (date_key)
GROUP BY ALL
