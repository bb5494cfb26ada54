SELECT customer_id, raw.customer_age AS age_text, typed.customer_age AS age,
       typed.customer_age BETWEEN 18 AND 100 AS is_plausible,
       count(*) AS line_count,
       first(typed.order_date ORDER BY typed.order_date DESC NULLS FIRST) AS last_seen
FROM dedup_transactions raw JOIN typed_values typed USING (transaction_id)
WHERE customer_id IS NOT NULL AND typed.customer_age IS NOT NULL
GROUP BY ALL
