WITH sales AS (
    SELECT iso_country_code, primary_city, order_ts::DATE AS date,
           coalesce(sum(order_total), 0) AS sales
    FROM order_header JOIN truck USING (truck_id)
    WHERE order_ts IS NOT NULL AND iso_country_code IS NOT NULL AND primary_city IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT iso_country_code, primary_city,
           unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM sales GROUP BY iso_country_code, primary_city
),
weather AS (
    SELECT country AS iso_country_code, city_name AS primary_city, date_valid_std AS date,
           avg(avg_temperature_air_2m_f) AS temperature, avg(tot_precipitation_in) AS precipitation,
           max(max_wind_speed_100m_mph) AS wind, true AS has_weather
    FROM history_day GROUP BY ALL
)
SELECT calendar.*, sales IS NULL AS is_idle, coalesce(sales, 0) AS daily_sales, temperature,
       precipitation, wind, has_weather
FROM calendar NATURAL LEFT JOIN sales NATURAL LEFT JOIN weather
