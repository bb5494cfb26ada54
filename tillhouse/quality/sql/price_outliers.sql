WITH compared AS (
    SELECT transaction_id, product_id, year, unit_price,
           median(unit_price::DECIMAL(18, 3)) OVER peers AS middle, count(*) OVER peers
               AS peer_lines
    FROM star_rows
    WHERE unit_price > 0
    WINDOW peers AS (PARTITION BY product_id, year)
)
SELECT transaction_id, product_id, year, unit_price, middle::DOUBLE AS median_price, peer_lines,
       unit_price / middle AS price_ratio
FROM compared
WHERE peer_lines >= 5 AND (unit_price >= 5 * middle OR 5 * unit_price <= middle)
