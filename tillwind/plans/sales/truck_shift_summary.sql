SELECT truck_id, shift_id, count(*) AS orders, coalesce(sum(order_total), 0) AS sales,
       min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts,
       max(epoch_us(order_ts) - epoch_us(previous_ts)) // 1000000 AS longest_gap_seconds,
       any_value(location_id ORDER BY visits DESC, location_id) AS main_location_id
FROM (SELECT *, lag(order_ts) OVER (PARTITION BY truck_id, shift_id ORDER BY order_ts)
    AS previous_ts,
             count(*) OVER (PARTITION BY truck_id, shift_id, location_id) AS visits
      FROM order_header
      WHERE truck_id IS NOT NULL AND shift_id IS NOT NULL AND order_ts IS NOT NULL)
GROUP BY ALL
