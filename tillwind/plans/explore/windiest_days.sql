SELECT country, city_name, date_valid_std, max(max_wind_speed_100m_mph) AS peak_wind_mph
FROM history_day GROUP BY ALL
ORDER BY peak_wind_mph DESC, date_valid_std NULLS LAST, country NULLS LAST, city_name NULLS LAST
LIMIT 20
