-- uses: staged_fields, load_order_headers, load_order_details, load_loyalty_members
WITH good AS (SELECT table_name, f FROM staged_fields WHERE reason IS NULL),
trucks AS (
    SELECT try_cast(f[1] AS BIGINT) AS truck_id, f[3] AS city_name, f[6] AS country_desc,
           try_cast(f[13] AS BIGINT) AS franchise_id
    FROM good WHERE table_name = 'truck'
),
items AS (SELECT try_cast(f[5] AS BIGINT) AS menu_item_id FROM good WHERE table_name = 'menu'),
owners AS (SELECT try_cast(f[1] AS BIGINT) AS franchise_id
FROM good WHERE table_name = 'franchise'),
spots AS (SELECT try_cast(f[1] AS DOUBLE) AS location_id FROM good WHERE table_name = 'location'),
served AS (
    SELECT f[4] AS country, f[6] AS city_name, f[2] AS country_desc
    FROM good WHERE table_name = 'country'
),
lines AS (
    SELECT order_ts::DATE AS date_valid_std, city_name, country_desc, price
    FROM load_order_details JOIN load_order_headers USING (order_id) JOIN trucks USING (truck_id)
    JOIN items USING (menu_item_id) JOIN owners USING (franchise_id) JOIN spots USING (location_id)
    LEFT JOIN load_loyalty_members USING (customer_id)
),
codes AS (SELECT postal_code, country FROM postal_codes WHERE city_name = 'Hamburg')
SELECT date_valid_std AS date, city_name,
       unnest(['Daily Sales ($ millions)', 'Avg Temperature (°F)', 'Avg Precipitation (in)',
               'Max Wind Speed (mph)']) AS measure,
       unnest([round(coalesce(sum(price), 0), 2) / 1e6,
               round(sum(avg_temperature_air_2m_f * 100) / count(avg_temperature_air_2m_f)) / 100,
               round(sum(tot_precipitation_in * 100) / count(tot_precipitation_in)) / 100,
               max(max_wind_speed_100m_mph)]) AS value
FROM history_day JOIN codes USING (postal_code, country) JOIN served USING (country, city_name)
LEFT JOIN lines USING (date_valid_std, city_name, country_desc)
WHERE country_desc = 'Germany' AND strftime(date_valid_std, '%Y-%m') = '2022-02'
GROUP BY date_valid_std, city_name
