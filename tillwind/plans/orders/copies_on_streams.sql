-- uses: copy_related_orders
SELECT table_name AS source_table, 'INSERT' AS change_action, false AS is_update, order_id,
       order_detail_id
FROM copy_related_orders
