-- uses: stream_new_orders
WITH marked AS (
    SELECT *, order_ts > lag(order_ts) OVER (PARTITION BY truck_id ORDER BY order_ts)
                  + INTERVAL 30 MINUTE AS starts
    FROM stream_new_orders WHERE truck_id IS NOT NULL AND order_ts IS NOT NULL
)
SELECT truck_id, min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts,
       count(*) AS orders,
       coalesce(sum(order_total), 0) AS sales
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY truck_id ORDER BY order_ts) AS spell
      FROM marked)
GROUP BY truck_id, spell
