-- uses: stream_new_orders
SELECT truck_id, time_bucket(INTERVAL 15 MINUTE, order_ts) - to_minutes(back) AS window_start,
       count(*) AS orders, coalesce(sum(order_total), 0) AS sales
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM stream_new_orders)
WHERE truck_id IS NOT NULL AND order_ts IS NOT NULL
GROUP BY ALL
