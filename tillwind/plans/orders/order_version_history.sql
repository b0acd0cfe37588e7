-- uses: header_changes
WITH versions AS (
    SELECT * FROM order_header
    UNION ALL BY NAME SELECT * FROM header_changes WHERE change_action = 'INSERT'
),
ended AS (
    SELECT *, (SELECT arg_min(later.ingested_at, later.change_id) FROM header_changes AS later
               WHERE later.order_id = versions.order_id
                 AND (later.change_id > versions.change_id OR versions.change_id IS NULL))
                     AS valid_to
    FROM versions WHERE order_id IS NOT NULL
)
SELECT order_id, change_id, ingested_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
       truck_id, customer_id, order_ts, order_total
FROM ended
