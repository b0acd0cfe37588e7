SELECT truck_id, primary_city,
       (SELECT count(*) FROM order_header
        WHERE truck_id = truck.truck_id AND order_channel = 'App') AS orders
FROM truck
