SELECT country, city_name, date_valid_std, max(max_wind_speed_100m_mph) AS peak_wind_mph,
       count(DISTINCT postal_code) AS postal_codes_hit
FROM history_day
SEMI JOIN country AS served ON iso_country = history_day.country AND city = city_name
WHERE date_valid_std IS NOT NULL AND max_wind_speed_100m_mph >= 50
GROUP BY ALL
