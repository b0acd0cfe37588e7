WITH ticked AS (
    SELECT *, change_action = 'INSERT' AND NOT is_update AS is_new,
           to_timestamp((epoch_us(ingested_at) // 300000000 + 1) * 300) AS tick
    FROM order_changes
),
runs AS (SELECT DISTINCT tick AS run_at FROM ticked WHERE source_table = 'order_header'),
consumed AS (
    SELECT *, order_id IS NOT NULL AND bool_or(is_new AND source_table = 'order_header')
                  OVER (PARTITION BY run_at, order_id) AS is_paired
    FROM ticked ASOF JOIN runs ON tick <= run_at
)
SELECT run_at, count(*) FILTER (source_table = 'order_header') AS header_changes,
       count(*) FILTER (source_table = 'order_detail') AS detail_changes,
       count(*) FILTER (source_table = 'order_detail' AND is_new AND is_paired) AS lines_paired,
       count(*) FILTER (source_table = 'order_detail' AND is_new
           AND NOT is_paired) AS lines_unpaired
FROM consumed GROUP BY ALL
