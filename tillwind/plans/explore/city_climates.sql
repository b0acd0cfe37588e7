SELECT country, city_name, count(*) AS readings, min(date_valid_std) AS first_date,
       max(date_valid_std) AS last_date,
       ((min(avg_temperature_air_2m_f) - 32) / 1.8)::DECIMAL(35, 4) AS coldest_celsius,
       (max(tot_precipitation_in) * 25.4)::DECIMAL(35, 4) AS wettest_millimeters,
       avg(max_wind_speed_100m_mph) AS mean_wind_mph
FROM history_day GROUP BY ALL
