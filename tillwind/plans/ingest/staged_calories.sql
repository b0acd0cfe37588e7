-- uses: load_order_details, load_menu_variant
SELECT menu_item_id, sum(quantity * kcal)::BIGINT AS kcal
FROM load_order_details JOIN load_menu_variant USING (menu_item_id)
GROUP BY ALL
