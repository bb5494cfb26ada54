SELECT transaction_id, full_date, year, year_month, is_weekend, customer_id, customer_name,
       age_band, latest_segment, product_id, product_name, product_category, product_subcategory,
       store_id, store_name, country, region, city, sales_channel, quantity, discount_percentage,
       sales_amount, profit, is_returned, is_net_revenue
FROM star_rows
