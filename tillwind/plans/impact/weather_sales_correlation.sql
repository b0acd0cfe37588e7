-- uses: city_daily_series
SELECT iso_country_code, primary_city, measure, count(value) AS days,
       if(isnan(corr(value, daily_sales)), NULL, corr(value, daily_sales)) AS correlation
FROM (SELECT *, unnest(['temperature', 'precipitation', 'wind']) AS measure,
             unnest([temperature, precipitation, wind]) AS value
      FROM city_daily_series)
GROUP BY ALL
