-- uses: stream_new_orders, daily_weather
SELECT change_id, order_id, truck_id, order_total, date_valid_std AS date, city_name, country_desc,
       count(*) AS readings, avg(avg_temperature_air_2m_f) AS avg_temperature_fahrenheit,
       max(max_wind_speed_100m_mph) AS max_wind_speed_100m_mph
FROM stream_new_orders
JOIN (SELECT *, row_number() OVER () AS truck_row FROM truck) AS truck USING (truck_id)
JOIN daily_weather
    ON date_valid_std = order_ts::DATE AND city_name = primary_city AND country_desc = truck.country
GROUP BY 1, 2, 3, 4, 5, 6, 7, truck_row
