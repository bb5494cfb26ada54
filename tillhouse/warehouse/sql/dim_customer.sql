SELECT customer_id, customer_name, customer_gender, customer_age,
       if(customer_age IS NULL, 'Unknown',
          ['18-24', '25-34', '35-44', '45-54', '55-64', '65+']
              [(least(greatest(customer_age, 15), 65) - 5) // 10]) AS age_band,
       last(customer_segment ORDER BY order_date NULLS LAST, order_time NULLS LAST, transaction_id)
           AS latest_segment
FROM sales_clean
WHERE customer_id IS NOT NULL
GROUP BY ALL
