WITH series AS (
    SELECT store_id,
           unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE
               AS full_date
    FROM net_lines
    GROUP BY store_id
), days AS (
    SELECT store_id, full_date, ifnull(sum(sales_amount), 0) AS net_revenue
    FROM series LEFT JOIN net_lines USING (store_id, full_date)
    GROUP BY ALL
)
SELECT *, avg(net_revenue) OVER earlier AS baseline_mean,
       stddev_samp(net_revenue) OVER earlier AS baseline_sd,
       (net_revenue - baseline_mean) / baseline_sd AS z_score
FROM days
WINDOW earlier AS (PARTITION BY store_id ORDER BY full_date
    ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 28 AND count(DISTINCT net_revenue) OVER earlier > 1
    AND abs(z_score) > 3
