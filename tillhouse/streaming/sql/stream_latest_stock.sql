WITH readings AS (
    SELECT raw.store_id, raw.product_id, message_id, sent_at, reported.order_date,
           reported.order_time, reported.inventory_level, reported.discount_percentage
    FROM judged_messages
)
SELECT DISTINCT ON (store_id, product_id) * EXCLUDE (sent_at),
       (inventory_level < 20 AND discount_percentage >= 20) IS TRUE AS markdown_on_low_stock
FROM readings
WHERE COLUMNS(* EXCLUDE (discount_percentage)) IS NOT NULL
ORDER BY order_date DESC, order_time DESC, sent_at DESC, message_id DESC
