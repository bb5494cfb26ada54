WITH promoted AS (
    SELECT message_id, sent_at, transaction_id, raw.store_id, raw.promotion_code,
           reported.discount_percentage, reported.sales_amount, reported.cost_amount
    FROM judged_messages
    WHERE raw.promotion_code IS NOT NULL AND clean.is_cancelled IS NOT TRUE
)
SELECT *, 100 * (sales_amount - cost_amount) / sales_amount AS margin_pct,
       cost_amount > sales_amount AS is_loss
FROM promoted
WHERE sales_amount > 0 AND cost_amount > 0.84 * sales_amount
