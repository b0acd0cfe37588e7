WITH keyed(table_name, key, whole_row) AS (
    SELECT 'order_header', [order_id::TEXT], to_json(t) FROM order_header AS t
    UNION ALL SELECT 'order_detail', [order_detail_id::TEXT], to_json(t) FROM order_detail AS t
    UNION ALL SELECT 'customer_loyalty', [customer_id::TEXT], to_json(t) FROM customer_loyalty AS t
    UNION ALL SELECT 'truck', [truck_id::TEXT], to_json(t) FROM truck AS t
    UNION ALL SELECT 'franchise', [franchise_id::TEXT], to_json(t) FROM franchise AS t
    UNION ALL SELECT 'truck_location', [location_id::TEXT], to_json(t) FROM truck_location AS t
    UNION ALL SELECT 'menu', [menu_item_id::TEXT], to_json(t) FROM menu AS t
    UNION ALL SELECT 'country', [iso_country, city], to_json(t) FROM country AS t
    UNION ALL SELECT 'postal_codes', [postal_code, country], to_json(t) FROM postal_codes AS t
    UNION ALL SELECT 'history_day', [postal_code, country, date_valid_std::TEXT], to_json(t)
    FROM history_day AS t
),
keys AS (
    SELECT table_name, list_count(key) = len(key) AS is_whole, count(*) AS copies,
           count(DISTINCT whole_row) AS versions
    FROM keyed GROUP BY table_name, key
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS total_rows,
       coalesce(sum(copies) FILTER (NOT is_whole), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (is_whole) AS distinct_keys,
       count(*) FILTER (is_whole AND copies > 1) AS repeated_keys,
       count(*) FILTER (is_whole AND versions > 1) AS conflicting_keys
FROM unnest(['order_header', 'order_detail', 'customer_loyalty', 'truck', 'franchise',
             'truck_location', 'menu', 'country', 'postal_codes', 'history_day']) AS t(table_name)
LEFT JOIN keys USING (table_name)
GROUP BY ALL
