SELECT rfm_segment,
       CASE WHEN rfm_segment IN ('Champions', 'Loyal') THEN 'rewards'
            WHEN rfm_segment IN ('At Risk', 'Lost') THEN 'markdown'
            ELSE 'none' END AS offer,
       count(DISTINCT customer_id) AS customers,
       100 * customers / (SELECT count(*) FROM v_customer_rfm) AS customer_pct,
       sum(sales_amount) AS net_revenue, sum(profit) AS net_profit,
       count(*) FILTER (discount_percentage >= 20) AS deep_lines,
       round(sum(markdown), 2) AS markdown_given
FROM net_lines JOIN v_customer_rfm USING (customer_id)
GROUP BY rfm_segment
