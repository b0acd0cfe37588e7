-- uses: stream_order_line_join
SELECT truck_id, order_ts, price, matched_at FROM stream_order_line_join
