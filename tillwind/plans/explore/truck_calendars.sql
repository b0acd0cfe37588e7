SELECT truck_id,
       unnest(generate_series(min(order_ts)::DATE, max(order_ts)::DATE, INTERVAL 1 DAY))::DATE
           AS date
FROM order_header GROUP BY truck_id
