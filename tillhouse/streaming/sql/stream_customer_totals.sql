SELECT customer_id, max(order_date) AS last_order_date, count(DISTINCT order_date) AS frequency,
       ifnull(sum(sales_amount), 0) AS monetary
FROM standing_feed_lines
WHERE customer_id IS NOT NULL
GROUP BY ALL
