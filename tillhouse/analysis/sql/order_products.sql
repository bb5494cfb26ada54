-- The products of each order, with the number and the share of all orders that hold each.
SELECT *, count(*) OVER (PARTITION BY product_id) AS holders,
       count(DISTINCT order_key) OVER () AS all_orders, holders / all_orders AS own_support
FROM (SELECT DISTINCT order_key, product_id FROM net_lines)
