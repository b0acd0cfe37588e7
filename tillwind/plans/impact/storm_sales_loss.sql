-- uses: city_daily_series
SELECT iso_country_code, primary_city, min(date) AS start_date, max(date) AS end_date,
       max(wind) AS peak_wind_mph, sum(daily_sales) AS storm_sales, sum(calm_day) AS expected_sales,
       sum(calm_day) - sum(daily_sales) AS lost_sales
FROM (SELECT *, avg(daily_sales) FILTER (wind < 50) OVER city AS calm_day,
             max(if(wind >= 50, NULL, date)) OVER (city ORDER BY date) AS day_before_storm
      FROM city_daily_series WINDOW city AS (PARTITION BY iso_country_code, primary_city))
WHERE wind >= 50
GROUP BY iso_country_code, primary_city, day_before_storm
