WITH versions AS (
    SELECT transaction_id,
           unnest(['customer_age', 'quantity', 'discount_percentage', 'sales_amount', 'profit',
                   'delivery_days']) AS field,
           unnest([raw.customer_age, raw.quantity, raw.discount_percentage, raw.sales_amount,
                   raw.profit, raw.delivery_days]) AS raw_text,
           unnest([reported.customer_age::DOUBLE, reported.quantity, reported.discount_percentage,
                   reported.sales_amount, reported.profit, reported.delivery_days]) AS old_value,
           unnest([clean.customer_age::DOUBLE, clean.quantity, clean.discount_percentage,
                   clean.sales_amount, clean.profit, clean.delivery_days]) AS new_value
    FROM line_findings
)
SELECT transaction_id, field, raw_text, old_value AS reported, new_value AS cleaned
FROM versions
WHERE old_value IS DISTINCT FROM new_value
