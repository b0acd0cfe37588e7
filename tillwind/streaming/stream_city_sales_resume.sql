-- uses: stream_city_sales
SELECT * FROM stream_city_sales
