-- uses: city_daily_series
SELECT iso_country_code, primary_city, min(date) AS start_date, max(date) AS end_date,
       count(*)::INT AS days, max(wind) AS peak_wind_mph
FROM (SELECT *, max(if(is_idle, NULL, date))
                    OVER (PARTITION BY iso_country_code, primary_city ORDER BY date) AS last_sale
      FROM city_daily_series)
WHERE is_idle
GROUP BY iso_country_code, primary_city, last_sale
