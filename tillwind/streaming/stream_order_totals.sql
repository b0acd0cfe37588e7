-- uses: stream_order_line_join
SELECT order_id, count(*) AS lines, sum(price) AS sales, max(matched_at) AS completed_at
FROM stream_order_line_join GROUP BY ALL
