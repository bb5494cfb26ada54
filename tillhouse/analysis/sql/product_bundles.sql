WITH pairs AS (
    SELECT a.product_id, b.product_id AS companion_id, count(*) AS together,
           together / any_value(a.holders) AS confidence,
           confidence / any_value(b.own_support) AS lift
    FROM order_products a JOIN order_products b USING (order_key)
    WHERE a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id
    HAVING together >= 3 AND 10000 * together >= any_value(a.all_orders)
)
SELECT product_id,
       (row_number() OVER (PARTITION BY product_id ORDER BY together DESC, companion_id))::INT
           AS position,
       companion_id, together, confidence, lift
FROM pairs
QUALIFY position <= 3
