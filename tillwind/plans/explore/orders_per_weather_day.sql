SELECT iso_country_code, primary_city, date, wind, count(order_ts) AS orders
FROM (SELECT country AS iso_country_code, city_name AS primary_city, date_valid_std AS date,
             max(max_wind_speed_100m_mph) AS wind
      FROM history_day GROUP BY ALL)
LEFT JOIN (SELECT *, order_ts::DATE AS date FROM order_header JOIN truck USING (truck_id))
    USING (iso_country_code, primary_city, date)
GROUP BY ALL
