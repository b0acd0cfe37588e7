-- uses: stream_new_order_lines
SELECT change_id, menu_item_name, quantity
FROM stream_new_order_lines JOIN menu USING (menu_item_id)
