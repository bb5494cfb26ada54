SELECT payment_method, sales_channel, count(*) AS transactions,
       round((100 * transactions / (SELECT count(*) FROM net_lines))::DECIMAL(30, 9), 2)
           AS pct_of_transactions,
       sum(sales_amount) AS net_revenue,
       round((net_revenue / transactions)::DECIMAL(30, 9), 2) AS avg_transaction_value
FROM net_lines
GROUP BY payment_method, sales_channel
