-- uses: stream_order_line_join
SELECT order_ts::DATE AS date, primary_city AS city_name, country AS country_desc,
       count(*) AS lines,
       coalesce(sum(price), 0) AS daily_sales
FROM stream_order_line_join JOIN truck USING (truck_id)
WHERE order_ts IS NOT NULL AND primary_city IS NOT NULL AND country IS NOT NULL
GROUP BY ALL
