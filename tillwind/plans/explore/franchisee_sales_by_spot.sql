SELECT franchise_id, last_name, location, item_category, coalesce(sum(price), 0) AS sales
FROM order_detail JOIN order_header USING (order_id) JOIN truck USING (truck_id)
JOIN menu USING (menu_item_id) JOIN franchise USING (franchise_id)
JOIN truck_location USING (location_id)
GROUP BY ALL
