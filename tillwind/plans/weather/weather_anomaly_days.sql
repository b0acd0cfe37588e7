SELECT country, postal_code, date_valid_std, measure, value, avg(value) OVER peers AS month_mean,
       (value - month_mean) / nullif(stddev_pop(value) OVER peers, 0) AS z_score
FROM (SELECT *, 'temperature' AS measure, avg_temperature_air_2m_f AS value FROM history_day
      UNION ALL SELECT *, 'wind', max_wind_speed_100m_mph FROM history_day)
WHERE country IS NOT NULL AND postal_code IS NOT NULL AND date_valid_std IS NOT NULL
WINDOW peers AS (PARTITION BY country, postal_code, measure, date_trunc('month', date_valid_std))
QUALIFY abs(z_score) > 2.5 + 1e-12
