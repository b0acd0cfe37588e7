-- uses: stream_order_line_join
SELECT row_number() OVER (ORDER BY last_updated DESC, date, city_name, country_desc)::INT
           AS position, *
FROM (SELECT order_ts::DATE AS date, primary_city AS city_name, country AS country_desc,
             coalesce(sum(price), 0) AS added_sales, max(matched_at) AS last_updated
      FROM stream_order_line_join JOIN truck USING (truck_id)
      WHERE order_ts IS NOT NULL AND primary_city IS NOT NULL AND country IS NOT NULL
      GROUP BY ALL)
QUALIFY position <= 10
