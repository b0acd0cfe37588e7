-- uses: weather_sales_backfill, load_order_headers, load_order_details, metric_readings
WITH runs AS (
    SELECT file_path, IF(epoch(min(staged_at)) < epoch(DATE '2022-03-09'),
                         TIMESTAMP '2022-03-09', TIMESTAMP '2022-03-14') AS clock
    FROM stage_records GROUP BY file_path
),
added AS (
SELECT date, city_name, country_desc, coalesce(sum(price), 0) AS daily_sales,
       (round(sum(f) / (100 * count(f))) / 100)::DECIMAL(38, 2) AS avg_temperature_fahrenheit,
       (round(sum(c) / (100 * count(c))) / 100)::DECIMAL(38, 2) AS avg_temperature_celsius,
       (round(sum(i) / (100 * count(i))) / 100)::DECIMAL(38, 2) AS avg_precipitation_inches,
       (round(sum(mm) / (100 * count(mm))) / 100)::DECIMAL(38, 2) AS avg_precipitation_millimeters,
       max(wind) AS max_wind_speed_100m_mph,
       max(greatest(header.clock, line.clock)) AS last_updated
FROM (FROM load_order_headers JOIN runs USING (file_path)) AS header
JOIN (FROM load_order_details JOIN runs USING (file_path)) AS line USING (order_id)
JOIN truck USING (truck_id)
JOIN metric_readings
    ON date = order_ts::DATE AND city_name = primary_city AND country_desc = country
WHERE country_desc = 'Germany' AND city = 'Hamburg'
GROUP BY ALL
)
SELECT * FROM weather_sales_backfill ANTI JOIN added USING (date, city_name, country_desc)
UNION ALL
SELECT added.* REPLACE (
           (added.daily_sales + coalesce(stored.daily_sales, 0))::DECIMAL(38, 2) AS daily_sales)
FROM added LEFT JOIN weather_sales_backfill AS stored USING (date, city_name, country_desc)
