-- uses: header_changes
WITH net AS (
    SELECT * EXCLUDE (change_id, ingested_at, change_action, is_update),
           sum(if(change_action = 'INSERT', 1, -1)) AS net
    FROM header_changes GROUP BY ALL HAVING net <> 0
)
SELECT * EXCLUDE (net), if(net > 0, 'INSERT', 'DELETE') AS change_action,
       EXISTS (SELECT 1 FROM net AS other
               WHERE other.order_id = this.order_id AND other.net * this.net < 0) AS is_update,
       abs(net)::BIGINT AS copies
FROM net AS this
