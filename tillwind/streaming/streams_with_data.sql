SELECT name || '_stream' AS stream_name, name IN (SELECT source_table
FROM order_changes) AS has_data
FROM unnest(['order_header', 'order_detail']) AS streams(name)
