WITH days AS (
    SELECT country, postal_code, date_valid_std AS date, avg(avg_temperature_air_2m_f) AS value
    FROM history_day
    WHERE country IS NOT NULL AND postal_code IS NOT NULL AND date_valid_std IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT country, postal_code,
           unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM days GROUP BY country, postal_code
)
SELECT calendar.*, value AS temperature_f, (calendar.date - measured.date)::INT AS days_stale
FROM calendar
ASOF LEFT JOIN (FROM days WHERE value IS NOT NULL) AS measured USING (country, postal_code, date)
