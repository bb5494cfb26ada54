-- Every fact with all attributes of its dimensions, and the order that it belongs to.
SELECT *, (customer_id, date_key) AS order_key,
       quantity::DECIMAL(20, 0) * unit_price AS list_value,
       list_value * discount_percentage * 0.01 AS markdown
FROM fact_sales
JOIN dim_date USING (date_key)
JOIN dim_customer USING (customer_id)
JOIN dim_product USING (product_id)
JOIN dim_store USING (store_id)
