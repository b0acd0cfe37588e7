-- uses: staged_fields
SELECT table_name, make_timestamp(epoch_us(arrived_at))::DATE AS staged_date,
       count(DISTINCT file_path) AS files, count(*) AS records,
       if(count(reason) = 0, 'loaded', 'failed') AS status,
       if(count(reason) = 0, count(*), 0) AS rows_loaded
FROM (SELECT *, min(staged_at) OVER (PARTITION BY file_path) AS arrived_at FROM staged_fields)
GROUP BY ALL
