WITH first_named AS (
    SELECT min(transaction_id) AS transaction_id
    FROM dedup_transactions
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL
    GROUP BY product_id
)
SELECT product_id, product_name, label.product_category, label.product_subcategory
FROM first_named
JOIN dedup_transactions USING (transaction_id)
JOIN title_cased_labels label USING (transaction_id)
