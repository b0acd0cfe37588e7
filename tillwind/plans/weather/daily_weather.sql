SELECT history_day.*, strftime(date_valid_std, '%Y-%m') AS yyyy_mm, postal_codes.city_name AS city,
       served.country AS country_desc
FROM history_day
JOIN postal_codes USING (postal_code, country)
JOIN country AS served ON iso_country = history_day.country AND served.city = history_day.city_name
