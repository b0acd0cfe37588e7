-- The changes to order_detail, with that table's columns only.
SELECT change_id, ingested_at, change_action, is_update, order_detail_id, order_id, menu_item_id,
       discount_id, line_number, quantity, unit_price, price, order_item_discount_amount
FROM order_changes WHERE source_table = 'order_detail'
