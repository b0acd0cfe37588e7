SELECT 1::BIGINT AS run_no, 'succeeded' AS state,
       count(*) FILTER (source_table = 'order_header') AS header_changes,
       count(*) FILTER (source_table = 'order_detail') AS detail_changes
FROM order_changes
HAVING count(*) > 0
