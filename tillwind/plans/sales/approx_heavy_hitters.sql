SELECT key_name, key_value, count(*) AS estimated_rows,
       (sum(count(*)) OVER (PARTITION BY key_name))::BIGINT AS total_rows
FROM (SELECT 'menu_item_id' AS key_name, menu_item_id AS key_value FROM order_detail
      UNION ALL SELECT 'truck_id', truck_id FROM order_header
      UNION ALL SELECT 'customer_id', customer_id FROM order_header)
WHERE key_value IS NOT NULL
GROUP BY key_name, key_value
QUALIFY estimated_rows * 100 >= total_rows
