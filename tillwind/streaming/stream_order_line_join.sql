-- uses: stream_new_orders, stream_new_order_lines
SELECT header.change_id AS header_change_id, line.change_id AS line_change_id, order_id, truck_id,
       order_ts, order_detail_id, menu_item_id, quantity, price,
       greatest(header.ingested_at, line.ingested_at) AS matched_at
FROM stream_new_orders AS header JOIN stream_new_order_lines AS line USING (order_id)
WHERE abs(epoch_us(header.ingested_at) - epoch_us(line.ingested_at)) <= 86400e6
