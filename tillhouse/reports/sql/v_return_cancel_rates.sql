SELECT product_category, country, region, count(*) AS transactions,
       count_if(is_cancelled)::BIGINT AS cancelled_txns,
       count_if(is_returned)::BIGINT AS returned_txns,
       count_if(status_return_mismatch)::BIGINT AS status_mismatch_txns,
       round((100 * cancelled_txns / transactions)::DECIMAL(30, 9), 2) AS cancel_rate_pct,
       round(try_cast(100 * returned_txns / (transactions - cancelled_txns) AS DECIMAL(30, 9)), 2)
           AS return_rate_pct,
       sum(if(is_returned AND is_net_revenue, ifnull(sales_amount, 0), 0)) AS returned_revenue
FROM star_rows
GROUP BY ALL
