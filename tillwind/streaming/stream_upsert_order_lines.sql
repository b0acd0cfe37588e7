-- uses: line_changes
SELECT * FROM order_detail ANTI JOIN line_changes USING (order_detail_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, ingested_at, change_action, is_update), change_id AS last_change_id
FROM line_changes WHERE order_detail_id IS NOT NULL
QUALIFY change_id = max(change_id) OVER (PARTITION BY order_detail_id) AND change_action = 'INSERT'
