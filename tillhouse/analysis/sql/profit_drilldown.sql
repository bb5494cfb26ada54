SELECT ['store', 'region', 'country', 'all'][1 + bit_count(grouping(country, region, store_id))]
           AS geo_level,
       ['quarter', 'year', 'all'][1 + bit_count(grouping(year, quarter))] AS time_level,
       country, region, store_id, year, quarter, count(*) AS transactions,
       count(DISTINCT order_key) AS orders, count(DISTINCT customer_id) AS customers,
       sum(sales_amount) AS net_revenue, sum(profit) AS net_profit
FROM net_lines
GROUP BY ROLLUP (country, region, store_id), ROLLUP (year, quarter)
HAVING transactions > 0
