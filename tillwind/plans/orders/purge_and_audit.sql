SELECT 'order_header' AS table_name, 0::BIGINT AS simulated_records_remaining,
       count(*) FILTER (order_id < 1000000000 OR order_id IS NULL) AS rows_kept,
       count(*) FILTER (order_id >= 1000000000) AS rows_deleted
FROM order_header
UNION ALL
SELECT 'order_detail', 0, count(*) FILTER (order_detail_id < 1000000000 OR order_detail_id IS NULL),
       count(*) FILTER (order_detail_id >= 1000000000)
FROM order_detail
