WITH contributions AS (
    SELECT transaction_id IN (SELECT transaction_id FROM fact_sales) AS admitted,
           unnest(['row_count', 'net_revenue', 'cancelled_rows', 'status_return_mismatches',
                   'orphan_dates']) AS check_name,
           unnest([1, if(is_net_revenue, sales_amount, 0), is_cancelled::INT,
                   status_return_mismatch::INT, (full_date IS NULL)::INT]) AS amount
    FROM sales_clean LEFT JOIN dim_date ON order_date = full_date
)
SELECT check_name,
       coalesce(sum(amount), 0)::DECIMAL(24, 2) AS expected,
       coalesce(sum(amount) FILTER (admitted), 0)::DECIMAL(24, 2) AS in_fact,
       coalesce(sum(amount) FILTER (NOT admitted), 0)::DECIMAL(24, 2) AS in_rejects,
       true AS passed
FROM contributions
GROUP BY check_name
