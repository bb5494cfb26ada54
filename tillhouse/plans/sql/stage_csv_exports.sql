WITH unquoted AS (
    SELECT file_name,
           [CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE nullif(field, '') END
            FOR field IN fields] AS f
    FROM delivered_records
    WHERE len(fields) = 36
)
SELECT file_name, f[1] AS transaction_id, f[2] AS order_id, f[3] AS customer_id,
       f[4] AS customer_name, f[5] AS customer_age, f[6] AS customer_gender,
       f[7] AS customer_segment, f[8] AS order_date, f[9] AS order_time, f[10] AS sales_channel,
       f[11] AS store_id, f[12] AS store_name, f[13] AS country, f[14] AS region, f[15] AS city,
       f[16] AS product_id, f[17] AS product_name, f[18] AS product_category,
       f[19] AS product_subcategory, f[20] AS quantity, f[21] AS unit_price,
       f[22] AS discount_percentage, f[23] AS sales_amount, f[24] AS cost_amount, f[25] AS profit,
       f[26] AS payment_method, f[27] AS order_status, f[28] AS shipping_method,
       f[29] AS delivery_days, f[30] AS return_flag, f[31] AS return_reason,
       f[32] AS sales_representative, f[33] AS promotion_code, f[34] AS customer_rating,
       f[35] AS inventory_level, f[36] AS order_year
FROM unquoted
