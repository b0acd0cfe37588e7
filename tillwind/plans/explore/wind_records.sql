SELECT country, postal_code, max(max_wind_speed_100m_mph) AS peak_wind_mph
FROM history_day GROUP BY ALL
