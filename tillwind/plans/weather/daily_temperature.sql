-- uses: daily_weather
SELECT country_desc, city_name, date_valid_std,
       avg(avg_temperature_air_2m_f) AS avg_temperature_air_2m_f
FROM daily_weather WHERE country_desc = 'Germany' AND city_name = 'Hamburg' AND yyyy_mm = '2022-02'
GROUP BY ALL
