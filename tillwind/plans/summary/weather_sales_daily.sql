-- uses: metric_readings, analytics_orders
SELECT reading.date, city_name, country_desc, coalesce(sum(price), 0) AS daily_sales,
       (round(sum(f) / (100 * count(f))) / 100)::DECIMAL(38, 2) AS avg_temperature_fahrenheit,
       (round(sum(c) / (100 * count(c))) / 100)::DECIMAL(38, 2) AS avg_temperature_celsius,
       (round(sum(i) / (100 * count(i))) / 100)::DECIMAL(38, 2) AS avg_precipitation_inches,
       (round(sum(mm) / (100 * count(mm))) / 100)::DECIMAL(38, 2) AS avg_precipitation_millimeters,
       max(wind) AS max_wind_speed_100m_mph
FROM metric_readings AS reading
LEFT JOIN analytics_orders AS line
    ON line.date = reading.date AND primary_city = city_name AND country = country_desc
WHERE country_desc = 'Germany' AND city = 'Hamburg' AND yyyy_mm = '2022-02'
GROUP BY ALL
