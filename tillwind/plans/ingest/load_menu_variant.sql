-- uses: staged_fields
SELECT f[1]::BIGINT AS menu_id, f[2]::BIGINT AS menu_type_id, f[3] AS menu_type,
       f[4] AS truck_brand_name, f[5]::BIGINT AS menu_item_id, f[6] AS menu_item_name,
       f[7] AS item_category, f[8] AS item_subcategory, f[9]::DECIMAL(38, 4) AS cost_of_goods_usd,
       f[10]::DECIMAL(38, 4) AS sale_price_usd,
       if(json_type(f[11], '$.kcal') LIKE '%BIGINT', try_cast(f[11] ->> '$.kcal' AS BIGINT), NULL)
           AS kcal,
       if(json_type(f[11], '$.flags.vegan') = 'BOOLEAN', (f[11] ->> '$.flags.vegan') = 'true', NULL)
           AS vegan,
       if(json_type(f[11], '$.recipe') = 'ARRAY', json_array_length(f[11], '$.recipe')::INT, NULL)
           AS recipe_entries
FROM staged_fields WHERE table_name = 'menu' AND reason IS NULL
