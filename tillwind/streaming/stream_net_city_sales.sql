-- uses: header_changes
SELECT order_ts::DATE AS date, primary_city AS city_name, country AS country_desc,
       sum(weight)::BIGINT AS orders, coalesce(sum(weight * order_total), 0) AS daily_sales
FROM (SELECT *, 1 AS weight FROM order_header
      UNION ALL BY NAME SELECT *, if(change_action = 'INSERT', 1, -1) AS weight FROM header_changes)
JOIN truck USING (truck_id)
WHERE order_ts IS NOT NULL AND primary_city IS NOT NULL AND country IS NOT NULL
GROUP BY ALL HAVING orders <> 0 OR daily_sales <> 0
