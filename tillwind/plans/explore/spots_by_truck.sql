SELECT truck_id, list_sort(list_distinct(list(location_id))) AS location_ids
FROM order_header GROUP BY ALL
