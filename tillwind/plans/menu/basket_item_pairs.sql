WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY menu_item_id) AS orders
    FROM (SELECT DISTINCT order_id, menu_item_id FROM order_detail)
    WHERE order_id IS NOT NULL AND menu_item_id IS NOT NULL
)
SELECT a.menu_item_id AS item_a, b.menu_item_id AS item_b, count(*) AS pair_orders,
       a.orders AS orders_a, b.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.orders * b.orders) AS lift
FROM items AS a JOIN items AS b ON a.order_id = b.order_id AND a.menu_item_id < b.menu_item_id
GROUP BY 1, 2, 4, 5
