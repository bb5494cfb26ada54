SELECT transaction_id, order_id, date_key, customer_id, product_id, store_id, order_time, quantity,
       unit_price, discount_percentage, sales_amount, cost_amount, profit, delivery_days,
       customer_rating, inventory_level, sales_channel, payment_method, order_status,
       shipping_method, return_flag, return_reason, sales_representative, promotion_code,
       is_unresolved_amount, is_cancelled, is_returned, status_return_mismatch, is_net_revenue
FROM sales_clean JOIN dim_date ON order_date = full_date
WHERE COLUMNS('_id$|^is_|_mismatch$') IS NOT NULL
