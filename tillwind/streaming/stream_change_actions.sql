SELECT source_table, make_timestamp(epoch_us(ingested_at))::DATE AS ingest_date,
       count(*) FILTER (change_action = 'INSERT' AND NOT is_update) AS inserts,
       count(*) FILTER (change_action = 'INSERT' AND is_update) AS updates,
       count(*) FILTER (change_action = 'DELETE' AND NOT is_update) AS deletes, count(*) AS records,
       count(*) FILTER (change_action = 'INSERT') - count(*) FILTER (change_action = 'DELETE')
           AS net_rows
FROM order_changes GROUP BY ALL
