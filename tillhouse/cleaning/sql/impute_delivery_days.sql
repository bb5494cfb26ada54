SELECT transaction_id, shipping_method,
       if(shipping_method IS NULL, NULL,
          median(reported.delivery_days::DECIMAL(9, 3)) OVER (PARTITION BY shipping_method))::DOUBLE
           AS median_days,
       reported.delivery_days IS NULL AS was_missing,
       CASE WHEN NOT was_missing THEN reported.delivery_days
            WHEN shipping_method = 'Pickup' THEN 0
            ELSE median_days END AS delivery_days
FROM typed_values reported JOIN title_cased_labels USING (transaction_id)
