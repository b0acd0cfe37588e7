-- uses: stream_new_orders
SELECT make_timestamp(epoch_us(ingested_at))::DATE AS ingest_date,
       CASE WHEN micros IS NULL THEN 'unknown' WHEN micros < 0 THEN 'ahead'
            WHEN micros < 300e6 THEN 'under_5_minutes' WHEN micros < 3600e6 THEN 'under_1_hour'
            WHEN micros < 86400e6 THEN 'under_1_day' WHEN micros < 7 * 86400e6 THEN 'under_7_days'
            ELSE 'later' END AS lag_band,
       count(*) AS orders, coalesce(sum(order_total), 0) AS sales,
       count(DISTINCT order_ts::DATE) AS order_days
FROM (SELECT *, epoch_us(ingested_at) - epoch_us(order_ts) AS micros FROM stream_new_orders)
GROUP BY ALL
