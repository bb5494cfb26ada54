WITH days AS (
    SELECT customer_id, order_date,
           last(customer_segment ORDER BY order_time NULLS LAST, transaction_id) AS segment
    FROM sales_clean
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND customer_segment IS NOT NULL
    GROUP BY ALL
), starts AS (
    FROM days
    QUALIFY (segment = lag(segment) OVER (PARTITION BY customer_id ORDER BY order_date)) IS NOT TRUE
)
SELECT customer_id, (row_number() OVER history)::INT AS version, segment AS customer_segment,
       order_date AS valid_from, lead(order_date) OVER history AS valid_to,
       valid_to IS NULL AS is_current
FROM starts
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date)
