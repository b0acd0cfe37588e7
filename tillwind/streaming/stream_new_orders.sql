-- uses: header_changes
SELECT * EXCLUDE (change_action, is_update)
FROM header_changes WHERE change_action = 'INSERT' AND NOT is_update
