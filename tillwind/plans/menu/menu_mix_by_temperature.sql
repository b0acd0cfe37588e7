WITH days AS (
    SELECT country AS iso_country_code, city_name AS primary_city, date_valid_std AS date,
           avg(avg_temperature_air_2m_f) AS temperature
    FROM history_day GROUP BY ALL HAVING temperature IS NOT NULL
),
bands AS (
    SELECT floor(temperature / 10)::INT * 10 AS band_f, item_subcategory, count(*) AS lines,
           coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(price), 0) AS sales
    FROM order_detail JOIN (SELECT *, order_ts::DATE AS date FROM order_header) USING (order_id)
    JOIN truck USING (truck_id) JOIN menu USING (menu_item_id)
    JOIN days USING (iso_country_code, primary_city, date)
    GROUP BY ALL
)
SELECT *, lines / sum(lines) OVER (PARTITION BY band_f) AS line_share FROM bands
