-- uses: line_changes
SELECT * EXCLUDE (change_action, is_update)
FROM line_changes WHERE change_action = 'INSERT' AND NOT is_update
