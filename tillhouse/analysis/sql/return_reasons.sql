WITH sums AS (
    SELECT product_category, ifnull(nullif(return_reason, ''), 'Unknown') AS reason,
           count(*) AS returned_lines, ifnull(sum(sales_amount), 0) AS returned_revenue
    FROM net_lines
    WHERE is_returned
    GROUP BY ALL
)
SELECT product_category,
       (row_number() OVER (PARTITION BY product_category ORDER BY returned_lines DESC, reason))::INT
           AS position,
       reason, returned_lines, returned_revenue,
       100 * returned_lines / sum(returned_lines) OVER (PARTITION BY product_category) AS share_pct
FROM sums
QUALIFY position <= 5
