WITH banded AS (
    SELECT *, median(inventory_level::DOUBLE) OVER (PARTITION BY product_id) AS usual,
           CASE WHEN inventory_level IS NULL THEN 'unknown'
                WHEN inventory_level < 0.5 * usual THEN 'low'
                WHEN inventory_level > 1.5 * usual THEN 'surplus'
                ELSE 'normal' END AS stock_band
    FROM net_lines
)
SELECT stock_band, discount_percentage, count(*) AS transactions,
       sum(quantity)::BIGINT AS units_sold, avg(quantity) AS avg_units,
       sum(sales_amount) AS net_revenue, sum(profit) AS net_profit,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY stock_band) AS band_share_pct
FROM banded
GROUP BY stock_band, discount_percentage
