-- uses: header_changes, line_changes
WITH headers AS (SELECT * EXCLUDE (change_id, ingested_at) FROM header_changes),
lines AS (SELECT * EXCLUDE (change_id, ingested_at) FROM line_changes),
stored_headers AS (
    FROM order_header UNION ALL BY NAME
    FROM headers WHERE change_action = 'INSERT' AND NOT is_update
),
stored_lines AS (
    FROM order_detail UNION ALL BY NAME FROM lines WHERE change_action = 'INSERT' AND NOT is_update
),
true_headers AS (
    FROM order_header
    UNION ALL SELECT * EXCLUDE (change_action, is_update)
    FROM headers WHERE change_action = 'INSERT'
    EXCEPT ALL SELECT * EXCLUDE (change_action, is_update)
    FROM headers WHERE change_action = 'DELETE'
),
true_lines AS (
    FROM order_detail
    UNION ALL SELECT * EXCLUDE (change_action, is_update) FROM lines WHERE change_action = 'INSERT'
    EXCEPT ALL SELECT * EXCLUDE (change_action, is_update) FROM lines WHERE change_action = 'DELETE'
),
sold AS (
    SELECT false AS is_true, truck_id, order_ts, price
    FROM stored_headers JOIN stored_lines USING (order_id)
    UNION ALL SELECT true, truck_id, order_ts, price
    FROM true_headers JOIN true_lines USING (order_id)
)
SELECT order_ts::DATE AS date, primary_city AS city_name, country AS country_desc,
       coalesce(sum(price) FILTER (NOT is_true), 0) AS stored_sales,
       coalesce(sum(price) FILTER (is_true), 0) AS true_sales, stored_sales - true_sales AS drift
FROM sold JOIN truck USING (truck_id)
WHERE order_ts IS NOT NULL AND primary_city IS NOT NULL AND country IS NOT NULL
GROUP BY 1, 2, 3 HAVING drift <> 0
