SELECT country, postal_code, history_day.city_name, count(*) AS readings,
       listed.city_name AS listed_city
FROM history_day
JOIN (SELECT *, row_number() OVER () AS code_row FROM postal_codes) AS listed
    USING (country, postal_code)
WHERE history_day.city_name IS DISTINCT FROM listed.city_name
GROUP BY 1, 2, 3, 5, code_row
