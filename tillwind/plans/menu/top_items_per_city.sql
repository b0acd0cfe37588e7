-- uses: harmonized_orders
SELECT country, primary_city, yyyy_mm,
       row_number() OVER (PARTITION BY country, primary_city, yyyy_mm
                          ORDER BY sales DESC, menu_item_id)::INT AS position,
       menu_item_id, sales, quantity
FROM (SELECT country, primary_city, strftime(order_ts, '%Y-%m') AS yyyy_mm, menu_item_id,
             coalesce(sum(price), 0) AS sales, coalesce(sum(quantity), 0)::BIGINT AS quantity
      FROM harmonized_orders
      WHERE order_ts IS NOT NULL AND country IS NOT NULL AND primary_city IS NOT NULL
      GROUP BY ALL)
QUALIFY position <= 5
