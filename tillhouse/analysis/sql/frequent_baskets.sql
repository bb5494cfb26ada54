WITH RECURSIVE held AS (
    SELECT order_key, [product_id] AS members, own_support AS by_chance, holders, all_orders
    FROM order_products
    UNION ALL
    SELECT order_key, list_append(members, product_id), by_chance * own_support,
           count(*) OVER (PARTITION BY members, product_id) AS together, held.all_orders
    FROM held JOIN order_products USING (order_key)
    WHERE len(members) < 4 AND product_id > members[-1]
    QUALIFY together >= 3 AND 2000 * together >= held.all_orders
)
SELECT DISTINCT array_to_string(members, ',') AS products, len(members)::INT AS set_size,
       holders AS orders, holders / all_orders AS support, support / by_chance AS lift
FROM held
WHERE len(members) > 1
