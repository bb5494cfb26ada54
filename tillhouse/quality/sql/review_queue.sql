SELECT transaction_id, store_id, order_date, order_status, return_flag, sales_amount,
       concat_ws(',',
           if(is_unresolved_amount, 'unresolved_amount', NULL),
           if(status_return_mismatch, 'status_return_mismatch', NULL),
           if(quantity < 1, 'bad_quantity', NULL),
           if(discount_percentage NOT BETWEEN 0 AND 30 OR discount_percentage % 5 <> 0,
              'bad_discount', NULL),
           if(region IS NULL, 'unknown_store', NULL),
           if(product_name IS NULL, 'unknown_product', NULL)) AS reasons
FROM sales_clean
WHERE reasons <> ''
