-- The changes to order_header, with that table's columns only.
SELECT * EXCLUDE (load_id, source_table, order_detail_id, menu_item_id, line_number, quantity,
                  unit_price, price, order_item_discount_amount)
FROM order_changes WHERE source_table = 'order_header'
