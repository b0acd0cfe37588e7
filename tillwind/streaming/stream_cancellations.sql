-- uses: header_changes
SELECT change_id, ingested_at, order_id, order_total
FROM header_changes WHERE change_action = 'DELETE' AND NOT is_update
