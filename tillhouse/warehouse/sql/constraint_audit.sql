WITH breaches AS (
    SELECT transaction_id, unnest(string_split(reasons, ',')) AS check_name FROM rejected_lines
    UNION ALL
    SELECT transaction_id, 'orphan_customer' FROM sales_clean
    WHERE customer_id NOT IN (SELECT customer_id FROM dim_customer)
    UNION ALL
    SELECT transaction_id, 'orphan_product' FROM sales_clean
    WHERE product_id NOT IN (SELECT product_id FROM dim_product)
    UNION ALL
    SELECT transaction_id, 'orphan_store' FROM sales_clean
    WHERE store_id NOT IN (SELECT store_id FROM dim_store)
    UNION ALL
    SELECT transaction_id, 'duplicate_transaction_id' FROM sales_clean
    QUALIFY count(*) OVER (PARTITION BY transaction_id) > 1
), checks AS (
    SELECT unnest(['null_order_id', 'null_order_date', 'null_customer_id', 'null_product_id',
                   'null_store_id', 'null_is_unresolved_amount', 'null_is_cancelled',
                   'null_is_returned', 'null_status_return_mismatch', 'null_is_net_revenue',
                   'orphan_date', 'orphan_customer', 'orphan_product', 'orphan_store',
                   'duplicate_transaction_id', 'any_violation']) AS check_name
)
SELECT check_name, count(transaction_id) AS violations, min(transaction_id) AS first_transaction_id
FROM checks
LEFT JOIN (FROM breaches UNION ALL SELECT DISTINCT transaction_id, 'any_violation' FROM breaches)
    USING (check_name)
GROUP BY check_name
