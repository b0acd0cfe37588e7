-- uses: stream_new_orders, stream_new_order_lines
WITH target AS (
    SELECT order_ts::DATE AS date, primary_city AS city_name, country AS country_desc,
           coalesce(sum(price), 0) AS stored
    FROM order_header JOIN order_detail USING (order_id) JOIN truck USING (truck_id)
    GROUP BY ALL
),
source AS (
    SELECT order_ts::DATE AS date, primary_city AS city_name, country AS country_desc,
           coalesce(sum(price), 0) AS added
    FROM stream_new_orders JOIN stream_new_order_lines USING (order_id) JOIN truck USING (truck_id)
    GROUP BY ALL
)
SELECT date, city_name, country_desc,
       if(added IS NULL, 'unchanged', if(stored IS NULL, 'inserted', 'updated')) AS outcome,
       coalesce(stored, 0) + coalesce(added, 0) AS daily_sales,
       if(added IS NULL, '2022-03-07', '2022-03-14')::TIMESTAMP AS last_updated
FROM target FULL JOIN source USING (date, city_name, country_desc)
