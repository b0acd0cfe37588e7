-- uses: daily_weather
SELECT country_desc, city_name, date_valid_std,
       max(max_wind_speed_100m_mph) AS max_wind_speed_100m_mph
FROM daily_weather WHERE country_desc = 'Germany' AND city_name = 'Hamburg'
GROUP BY ALL
