WITH touches AS (
    SELECT unnest([
        (1, 'duplicates', raw.copies - 1),
        (2, 'product_name_missing', (raw.product_name IS NULL)::INT),
        (3, 'region_normalised', (raw.region <> clean.region)::INT),
        (3, 'payment_normalised', (raw.payment_method <> clean.payment_method)::INT),
        (4, 'bad_quantity', is_bad_qty::INT),
        (4, 'bad_discount', is_bad_disc::INT),
        (4, 'sales_recomputed', (clean.sales_amount <> reported.sales_amount)::INT),
        (4, 'profit_recomputed', (clean.profit <> reported.profit)::INT),
        (4, 'unresolved_amount', clean.is_unresolved_amount::INT),
        (5, 'delivery_missing', (reported.delivery_days IS NULL)::INT),
        (6, 'cancelled', clean.is_cancelled::INT),
        (6, 'status_return_mismatch', clean.status_return_mismatch::INT)]) AS touch
    FROM line_findings
    UNION ALL
    SELECT unnest([
        (2, 'customer_name_unknown', (customer_name = 'Unknown Customer')::BIGINT),
        (2, 'customer_gender_unknown', (customer_gender = 'Unknown')::INT),
        (2, 'age_conflicts', (distinct_ages > 1)::INT)])
    FROM resolve_customers
)
SELECT touch[1] AS step, touch[2] AS rule, coalesce(sum(touch[3]), 0)::BIGINT AS rows_affected
FROM touches
GROUP BY ALL
