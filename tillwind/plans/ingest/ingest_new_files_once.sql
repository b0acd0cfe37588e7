-- uses: staged_fields
SELECT file_path, table_name,
       if(min(staged_at) < TIMESTAMPTZ '2022-03-09 00:00:00+00', 1, 2) AS run_no,
       count(*) - count(reason) AS rows_loaded, count(reason) AS rows_rejected
FROM staged_fields WHERE table_name IN ('order_header', 'order_detail')
GROUP BY ALL
