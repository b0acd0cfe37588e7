-- uses: staged_fields
SELECT file_path, reason IS NULL AS is_good, count(*) AS records,
       sum(if(reason IS NULL, f[8], NULL)::DECIMAL(38, 4)) AS sales
FROM staged_fields WHERE table_name = 'order_detail'
GROUP BY ALL
