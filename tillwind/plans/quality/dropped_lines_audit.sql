WITH followed AS (
    SELECT any_value(price) AS price,
           max(CASE WHEN header.order_id IS NULL THEN 1 WHEN truck.truck_id IS NULL THEN 2
                    WHEN menu.menu_item_id IS NULL THEN 3 WHEN franchise.franchise_id IS NULL THEN 4
                    WHEN spot.location_id IS NULL THEN 5 ELSE 6 END) AS step
    FROM (SELECT *, row_number() OVER () AS line_no FROM order_detail)
    LEFT JOIN order_header AS header USING (order_id) LEFT JOIN truck USING (truck_id)
    LEFT JOIN menu USING (menu_item_id) LEFT JOIN franchise USING (franchise_id)
    LEFT JOIN truck_location AS spot ON header.location_id = spot.location_id::DOUBLE
    GROUP BY line_no
)
SELECT outcome, count(followed.step) AS lines, coalesce(sum(price), 0) AS sales
FROM (VALUES (1, 'no_header'), (2, 'no_truck'), (3, 'no_menu_item'), (4, 'no_franchise'),
             (5, 'no_location'), (6, 'kept')) AS outcomes(step, outcome)
LEFT JOIN followed USING (step)
GROUP BY ALL
