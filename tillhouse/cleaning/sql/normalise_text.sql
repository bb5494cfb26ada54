SELECT label.* EXCLUDE (payment_method, product_category, product_subcategory),
       CASE WHEN lower(replace(label.payment_method, ' ', '')) = 'debitcard' THEN 'Debit Card'
            WHEN label.payment_method = 'Paypal' THEN 'PayPal'
            ELSE coalesce(label.payment_method, 'Unknown') END AS payment_method,
       region_clean AS region
FROM title_cased_labels label
JOIN dedup_transactions USING (transaction_id)
LEFT JOIN store_regions USING (store_id)
