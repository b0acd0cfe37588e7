-- uses: long_weather
SELECT * REPLACE (CASE measure WHEN 'avg_temperature_air_2m_f' THEN 'Temperature (°F)'
                               WHEN 'tot_precipitation_in' THEN 'Precipitation (in)'
                               ELSE 'Wind Speed (mph)' END AS measure)
FROM long_weather
