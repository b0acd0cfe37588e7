-- uses: staged_fields
SELECT table_name, count(DISTINCT file_path) AS files,
       count(file_path) - count(reason) AS rows_loaded, count(reason) AS rows_rejected
FROM unnest(['country', 'franchise', 'location', 'menu', 'truck', 'order_header', 'order_detail',
             'customer_loyalty']) AS datasets(table_name)
LEFT JOIN staged_fields USING (table_name)
GROUP BY ALL
