-- uses: weather_sales_backfill, stream_order_line_join
WITH readings AS (
    SELECT date_valid_std AS date, arrival.city_name, served.country AS country_desc, arrived_at,
           row_number() OVER (PARTITION BY date_valid_std, arrival.city_name ORDER BY arrived_at)
               = 1 AS is_first,
           (avg_temperature_air_2m_f * 10000)::BIGINT AS f,
           round((avg_temperature_air_2m_f - 32) * 50000 / 9)::BIGINT AS c,
           (tot_precipitation_in * 10000)::BIGINT AS i,
           (tot_precipitation_in * 254000)::BIGINT AS mm,
           max_wind_speed_100m_mph AS wind
    FROM weather_arrivals AS arrival
    JOIN postal_codes USING (postal_code, country)
    JOIN country AS served ON iso_country = arrival.country AND served.city = arrival.city_name
    WHERE served.country = 'Germany' AND postal_codes.city_name = 'Hamburg'
),
added AS (
SELECT date, city_name, country_desc, coalesce(sum(price), 0) AS daily_sales,
       (round(sum(f) / (100 * count(f))) / 100)::DECIMAL(38, 2) AS avg_temperature_fahrenheit,
       (round(sum(c) / (100 * count(c))) / 100)::DECIMAL(38, 2) AS avg_temperature_celsius,
       (round(sum(i) / (100 * count(i))) / 100)::DECIMAL(38, 2) AS avg_precipitation_inches,
       (round(sum(mm) / (100 * count(mm))) / 100)::DECIMAL(38, 2) AS avg_precipitation_millimeters,
       max(wind) AS max_wind_speed_100m_mph,
       TIMESTAMP '2022-03-18' AS last_updated,
       count(*) FILTER (is_first AND arrived_at > matched_at) AS late_lines,
       coalesce(sum(price) FILTER (is_first AND arrived_at > matched_at), 0) AS late_sales
FROM stream_order_line_join JOIN truck USING (truck_id)
JOIN readings ON date = order_ts::DATE AND city_name = primary_city AND country_desc = country
GROUP BY ALL
)
SELECT *, 0::BIGINT AS late_lines, 0::DECIMAL(38, 4) AS late_sales
FROM weather_sales_backfill ANTI JOIN added USING (date, city_name, country_desc)
UNION ALL
SELECT added.* REPLACE (
           (added.daily_sales + coalesce(stored.daily_sales, 0))::DECIMAL(38, 2) AS daily_sales)
FROM added LEFT JOIN weather_sales_backfill AS stored USING (date, city_name, country_desc)
