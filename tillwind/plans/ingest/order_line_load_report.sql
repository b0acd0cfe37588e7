-- uses: staged_fields
SELECT file_path, count(*) AS records, count(*) - count(reason) AS rows_loaded,
       count(reason) AS rows_rejected
FROM staged_fields WHERE table_name = 'order_detail'
GROUP BY ALL
