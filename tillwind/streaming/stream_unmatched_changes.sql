-- uses: stream_order_line_join
SELECT change_id, source_table, ingested_at, order_id,
       if(source_table = 'order_header', order_total, price) AS amount
FROM order_changes
WHERE change_action = 'INSERT' AND NOT is_update
  AND change_id NOT IN (SELECT unnest([header_change_id, line_change_id])
  FROM stream_order_line_join)
