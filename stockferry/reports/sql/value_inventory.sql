WITH costs AS (
    SELECT trim(product, $blanks) AS item, sum(cost_price::DECIMAL(19, 2) * quantity) / sum(quantity) AS unit_cost
    FROM old_product_entry WHERE quantity > 0 AND cost_price > 0 GROUP BY 1
),
categories AS (SELECT trim(item_no, $blanks) AS item, min(category_id) AS category_id FROM new_product GROUP BY 1)
SELECT CASE grouping(category_id, area) WHEN 0 THEN 'area' WHEN 1 THEN 'category' ELSE 'total' END AS level,
       category_id, area, count(*) AS stock_rows, coalesce(sum(quantity), 0) AS quantity,
       count(*) - count(unit_cost) AS uncosted_rows, coalesce(sum(quantity * unit_cost), 0) AS stock_value
FROM (SELECT trim(product_id, $blanks) AS item, area, quantity FROM new_inventory WHERE quantity > 0)
LEFT JOIN costs USING (item)
LEFT JOIN categories USING (item)
GROUP BY ROLLUP (category_id, area)
