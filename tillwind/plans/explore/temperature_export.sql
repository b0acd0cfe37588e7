SELECT country, postal_code, date_valid_std, avg_temperature_air_2m_f, '°F' AS unit FROM history_day
