WITH first_days AS (
    SELECT customer_id, full_date AS first_day, year_month AS cohort,
           bool_or(discount_percentage >= 20) AS won_by_markdown
    FROM (FROM net_lines QUALIFY full_date = min(full_date) OVER (PARTITION BY customer_id))
    GROUP BY ALL
), members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort, won_by_markdown) AS cohort_size FROM first_days
)
SELECT cohort, won_by_markdown, date_diff('month', first_day, full_date)::INT AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       100 * active_customers / cohort_size AS retention_pct, sum(profit) AS net_profit
FROM net_lines JOIN members USING (customer_id)
GROUP BY cohort, won_by_markdown, months_since, cohort_size
