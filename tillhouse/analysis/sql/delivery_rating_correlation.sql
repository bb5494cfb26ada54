WITH rated AS (
    SELECT shipping_method, year, reported.delivery_days AS waited,
           reported.customer_rating AS stars
    FROM net_lines JOIN typed_values reported USING (transaction_id)
    WHERE waited BETWEEN 0 AND 60 AND stars BETWEEN 1 AND 5
)
SELECT shipping_method, year, count(*) AS rated_lines,
       if(min(waited) < max(waited) AND min(stars) < max(stars), corr(stars, waited), NULL)
           AS correlation,
       if(min(waited) < max(waited), regr_slope(stars, waited), NULL) AS stars_per_day
FROM rated
GROUP BY shipping_method, year
