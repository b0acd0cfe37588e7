-- uses: city_daily_series
SELECT iso_country_code, primary_city, today.date, today.daily_sales,
       avg(earlier.daily_sales) AS baseline_sales, today.wind AS peak_wind_mph,
       today.precipitation AS avg_precipitation_in
FROM city_daily_series AS today
JOIN city_daily_series AS earlier USING (iso_country_code, primary_city)
WHERE today.date - earlier.date BETWEEN 1 AND 28
GROUP BY 1, 2, 3, 4, 6, 7
HAVING count(*) = 28 AND sum(earlier.daily_sales) > greatest(56 * today.daily_sales, 0)
