WITH centred AS (
    SELECT product_category, product_id,
           count(DISTINCT discount_percentage) OVER own AS discounts,
           ln(1 - discount_percentage / 100) - avg(ln(1 - discount_percentage / 100)) OVER own AS x,
           ln(quantity) - avg(ln(quantity)) OVER own AS y
    FROM net_lines
    WHERE quantity > 0 AND discount_percentage BETWEEN 0 AND 30
    WINDOW own AS (PARTITION BY product_id)
)
SELECT product_category, count(*) AS transactions, count(DISTINCT product_id) AS products,
       if(max(discounts) > 1, sum(x * y) / sum(x * x), NULL) AS elasticity
FROM centred
GROUP BY product_category
