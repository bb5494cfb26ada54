WITH activity AS (
    SELECT year_end, customer_id, max(full_date) AS last_day, count(DISTINCT full_date) AS visits,
           sum(sales_amount) AS spent
    FROM (SELECT *, unnest(range(year, 2026))::INT AS year_end FROM net_lines)
    GROUP BY ALL
), fifths AS (
    SELECT year_end, customer_id,
           ntile(5) OVER (PARTITION BY year_end ORDER BY last_day, customer_id) AS r_score,
           ntile(5) OVER (PARTITION BY year_end ORDER BY visits, customer_id) AS f_score,
           ntile(5) OVER (PARTITION BY year_end ORDER BY spent NULLS LAST, customer_id) AS m_score
    FROM activity
), moves AS (
    SELECT year_end AS year, rfm_segment AS to_segment,
           lag(rfm_segment, 1, 'None') OVER (PARTITION BY customer_id ORDER BY year_end)
               AS from_segment
    FROM fifths JOIN rfm_segments USING (r_score, f_score, m_score)
)
SELECT year, from_segment, to_segment, count(*) AS customers,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY year, from_segment) AS from_share_pct
FROM moves
WHERE year > 2022
GROUP BY year, from_segment, to_segment
