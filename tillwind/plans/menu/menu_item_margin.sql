WITH items AS (
    SELECT menu_item_id, unit_cost, count(DISTINCT order_id) AS orders,
           coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(price), 0) AS sales
    FROM (SELECT menu_item_id, max(cost_of_goods_usd) AS unit_cost FROM menu GROUP BY ALL)
    LEFT JOIN (FROM order_detail WHERE quantity IS NOT NULL AND price IS NOT NULL)
        USING (menu_item_id)
    WHERE menu_item_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, sales - quantity * unit_cost AS margin, margin / nullif(sales, 0) AS margin_rate
FROM items
