-- Each staged record of a dataset with its unquoted fields, f, and its verdict.
WITH layouts(table_name, zone, width) AS (VALUES
    ('country', 'raw_pos', 7), ('franchise', 'raw_pos', 7), ('location', 'raw_pos', 7),
    ('menu', 'raw_pos', 11), ('truck', 'raw_pos', 14), ('order_header', 'raw_pos', 16),
    ('order_detail', 'raw_pos', 9), ('customer_loyalty', 'raw_customer', 15)
),
rules(table_name, place, column_name, kind) AS (VALUES
    ('country', 1, 'country_id', 'integer'), ('country', 3, 'iso_currency', 'three'),
    ('country', 4, 'iso_country', 'two'), ('country', 5, 'city_id', 'integer'),
    ('franchise', 1, 'franchise_id', 'integer'), ('location', 1, 'location_id', 'integer'),
    ('menu', 1, 'menu_id', 'integer'), ('menu', 2, 'menu_type_id', 'integer'),
    ('menu', 5, 'menu_item_id', 'integer'), ('menu', 9, 'cost_of_goods_usd', 'money'),
    ('menu', 10, 'sale_price_usd', 'money'), ('menu', 11, 'menu_item_health_metrics_obj', 'json'),
    ('truck', 1, 'truck_id', 'integer'), ('truck', 2, 'menu_type_id', 'integer'),
    ('truck', 8, 'franchise_flag', 'integer'), ('truck', 9, 'year', 'integer'),
    ('truck', 12, 'ev_flag', 'integer'), ('truck', 13, 'franchise_id', 'integer'),
    ('truck', 14, 'truck_opening_date', 'date'),
    ('order_header', 1, 'order_id', 'integer'), ('order_header', 2, 'truck_id', 'integer'),
    ('order_header', 3, 'location_id', 'double'), ('order_header', 4, 'customer_id', 'integer'),
    ('order_header', 6, 'shift_id', 'integer'), ('order_header', 7, 'shift_start_time', 'time'),
    ('order_header', 8, 'shift_end_time', 'time'), ('order_header', 10, 'order_ts', 'timestamp'),
    ('order_header', 12, 'order_currency', 'three'), ('order_header', 13, 'order_amount', 'money'),
    ('order_header', 16, 'order_total', 'money'),
    ('order_detail', 1, 'order_detail_id', 'integer'), ('order_detail', 2, 'order_id', 'integer'),
    ('order_detail', 3, 'menu_item_id', 'integer'), ('order_detail', 5, 'line_number', 'integer'),
    ('order_detail', 6, 'quantity', 'quantity'), ('order_detail', 7, 'unit_price', 'money'),
    ('order_detail', 8, 'price', 'money'),
    ('customer_loyalty', 1, 'customer_id', 'integer'),
    ('customer_loyalty', 12, 'sign_up_date', 'date'),
    ('customer_loyalty', 13, 'birthday_date', 'date')
),
split AS (
    SELECT stage_records.*, table_name,
           [CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"')
                 WHEN x NOT IN ('', '\N') THEN x END
            FOR x IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f,
           len(f) <> width
               OR NOT regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",]*),)+')
                   AS malformed
    FROM stage_records JOIN layouts ON starts_with(file_path, zone || '/' || table_name || '/')
),
misfits AS (
    SELECT file_path, record_no, arg_min(column_name, place) AS column_name
    FROM (SELECT *, f[place] AS v FROM split JOIN rules USING (table_name) WHERE NOT malformed)
    WHERE v IS NOT NULL AND NOT CASE kind
        WHEN 'integer' THEN v SIMILAR TO '-?\d+' AND try_cast(v AS BIGINT) IS NOT NULL
        WHEN 'quantity' THEN v SIMILAR TO '-?0*\d{1,5}'
        WHEN 'money' THEN v SIMILAR TO '-?\d+(\.\d+)?' AND try_cast(v AS DECIMAL(38, 4)) IS NOT NULL
        WHEN 'double' THEN v SIMILAR TO '-?0*\d{1,308}(\.\d+)?'
        WHEN 'date' THEN v SIMILAR TO '\d{4}-\d\d-\d\d' AND try_cast(v AS DATE) IS NOT NULL
        WHEN 'time' THEN v SIMILAR TO '([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,9})?'
        WHEN 'timestamp' THEN try_cast(v[:10] AS DATE) IS NOT NULL
            AND v SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,9})?'
        WHEN 'two' THEN length(v) <= 2
        WHEN 'three' THEN length(v) <= 3
        WHEN 'json' THEN json_valid(v)
    END
    GROUP BY ALL
)
SELECT *,
       CASE WHEN malformed THEN 'malformed' WHEN column_name IS NOT NULL THEN 'bad_value' END
           AS reason
FROM split LEFT JOIN misfits USING (file_path, record_no)
