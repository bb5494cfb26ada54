WITH activity AS (
    SELECT customer_id, customer_name, customer_gender, age_band, latest_segment,
           max(full_date) AS last_order_date,
           min((SELECT max(full_date) FROM star_rows) - full_date)::INT AS recency_days,
           count(DISTINCT full_date) AS frequency, sum(sales_amount) AS monetary,
           round((monetary / frequency)::DECIMAL(30, 9), 2) AS avg_order_value
    FROM net_lines
    GROUP BY ALL
), fifths AS (
    SELECT *,
           (ntile(5) OVER (ORDER BY last_order_date, customer_id))::INT AS r_score,
           (ntile(5) OVER (ORDER BY frequency, customer_id))::INT AS f_score,
           (ntile(5) OVER (ORDER BY monetary NULLS LAST, customer_id))::INT AS m_score
    FROM activity
)
SELECT fifths.*, rfm_segment FROM fifths JOIN rfm_segments USING (r_score, f_score, m_score)
