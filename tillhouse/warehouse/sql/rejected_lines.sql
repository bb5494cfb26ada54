SELECT transaction_id, store_id, order_date, sales_amount,
       concat_ws(',',
           if(order_id IS NULL, 'null_order_id', NULL),
           if(order_date IS NULL, 'null_order_date', NULL),
           if(customer_id IS NULL, 'null_customer_id', NULL),
           if(product_id IS NULL, 'null_product_id', NULL),
           if(store_id IS NULL, 'null_store_id', NULL),
           if(is_unresolved_amount IS NULL, 'null_is_unresolved_amount', NULL),
           if(is_cancelled IS NULL, 'null_is_cancelled', NULL),
           if(is_returned IS NULL, 'null_is_returned', NULL),
           if(status_return_mismatch IS NULL, 'null_status_return_mismatch', NULL),
           if(is_net_revenue IS NULL, 'null_is_net_revenue', NULL),
           if(order_date NOT IN (SELECT full_date FROM dim_date), 'orphan_date', NULL)) AS reasons
FROM sales_clean ANTI JOIN fact_sales USING (transaction_id)
