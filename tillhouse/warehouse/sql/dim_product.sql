SELECT DISTINCT product_id, product_name, product_category, product_subcategory
FROM sales_clean
WHERE product_id IS NOT NULL
