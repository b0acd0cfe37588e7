SELECT unnest([1, 2, 3, 4, 5]) AS step, source_table || '_stream' AS stream_name,
       unnest([0, early, early, 0, late]) AS records
FROM (SELECT source_table,
             count(*) FILTER (ingested_at < TIMESTAMPTZ '2022-03-11 00:00:00+00') AS early,
             count(change_id) - early AS late
      FROM unnest(['order_header', 'order_detail']) AS streams(source_table)
      LEFT JOIN order_changes USING (source_table) GROUP BY source_table)
