SELECT message_id, sent_at, transaction_id, clean.customer_id, clean.product_id, clean.store_id,
       clean.region, clean.order_date, clean.payment_method, clean.order_status, clean.quantity,
       clean.discount_percentage, clean.sales_amount, clean.profit, clean.is_unresolved_amount
FROM judged_messages
WHERE transaction_id IS NOT NULL
