SELECT country, city_name, avg(avg_temperature_air_2m_f) AS mean_temperature_f
FROM history_day GROUP BY ALL
