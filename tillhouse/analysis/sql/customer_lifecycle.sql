WITH days AS (
    SELECT clean.customer_id, order_date, ifnull(sum(clean.sales_amount), 0) AS order_value,
           list(customer_segment) AS labels
    FROM sales_clean clean SEMI JOIN net_lines USING (transaction_id)
    GROUP BY ALL
)
SELECT customer_id, order_date, (row_number() OVER history)::INT AS order_number,
       if(order_number = 1, 'New Customer', 'Returning Customer') AS lifecycle,
       (order_date - lag(order_date) OVER history)::INT AS days_since_previous,
       order_value, sum(order_value) OVER history AS value_to_date,
       list_contains(labels, if(order_number = 1, 'Returning Customer', 'New Customer'))
           AS label_disagrees
FROM days
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date)
