-- uses: metric_readings, analytics_orders
WITH sales AS (
    SELECT date, primary_city AS city_name, country AS country_desc, sum(price) AS sales
    FROM analytics_orders GROUP BY ALL
)
SELECT date, city_name, country_desc, count(*) AS readings, coalesce(max(sales), 0) AS daily_sales,
       (round(sum(f) / (100 * count(f))) / 100)::DECIMAL(38, 2) AS avg_temperature_fahrenheit,
       (round(sum(c) / (100 * count(c))) / 100)::DECIMAL(38, 2) AS avg_temperature_celsius,
       (round(sum(i) / (100 * count(i))) / 100)::DECIMAL(38, 2) AS avg_precipitation_inches,
       (round(sum(mm) / (100 * count(mm))) / 100)::DECIMAL(38, 2) AS avg_precipitation_millimeters,
       max(wind) AS max_wind_speed_100m_mph
FROM metric_readings LEFT JOIN sales USING (date, city_name, country_desc)
WHERE date IS NOT NULL
GROUP BY ALL
