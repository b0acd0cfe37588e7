SELECT location_id, location,
       (SELECT count(*) FROM order_header WHERE location_id = spot.location_id::DOUBLE) AS orders
FROM truck_location AS spot WHERE location_id::DOUBLE IN (SELECT location_id FROM order_header)
