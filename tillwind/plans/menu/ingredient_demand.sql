WITH entries AS (
    SELECT menu_item_id,
           unnest(json_extract(try_cast(menu_item_health_metrics_obj AS JSON), '$.recipe[*]'))
               AS entry
    FROM menu
)
SELECT truck_id, date_trunc('week', order_ts)::DATE AS week_start,
       entry ->> '$.ingredient' AS ingredient,
       sum(quantity * (entry ->> '$.grams')::BIGINT)::BIGINT AS grams
FROM order_detail JOIN order_header USING (order_id) JOIN entries USING (menu_item_id)
WHERE truck_id IS NOT NULL AND order_ts IS NOT NULL AND quantity IS NOT NULL
  AND json_type(entry, '$.ingredient') = 'VARCHAR' AND json_type(entry, '$.grams') LIKE '%BIGINT'
GROUP BY ALL
