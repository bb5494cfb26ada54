SELECT transaction_id, order_id, raw.customer_id, customer.customer_name, customer.customer_gender,
       label.customer_segment, customer.customer_age, typed.order_date, typed.order_time,
       typed.order_year, label.sales_channel, store_id, store_name, country, label.region,
       label.city, raw.product_id, product.product_name, product.product_category,
       product.product_subcategory, repaired.quantity, typed.unit_price,
       repaired.discount_percentage, settled.sales_amount, typed.cost_amount, settled.profit,
       label.payment_method, label.order_status, label.shipping_method, delivery.delivery_days,
       label.return_flag, label.return_reason, sales_representative, promotion_code,
       typed.customer_rating, typed.inventory_level, is_unresolved_amount,
       label.order_status = 'Cancelled' AS is_cancelled,
       label.return_flag = 'Yes' OR label.order_status = 'Returned' AS is_returned,
       label.return_flag = 'Yes' AND label.order_status <> 'Returned' AS status_return_mismatch,
       NOT is_cancelled AS is_net_revenue
FROM dedup_transactions raw
JOIN typed_values typed USING (transaction_id)
JOIN normalise_text label USING (transaction_id)
JOIN repair_quantity_discount repaired USING (transaction_id)
JOIN reconcile_amounts settled USING (transaction_id)
JOIN impute_delivery_days delivery USING (transaction_id)
LEFT JOIN resolve_customers customer USING (customer_id)
LEFT JOIN product_lookup product USING (product_id)
