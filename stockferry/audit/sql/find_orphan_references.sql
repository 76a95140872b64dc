WITH items AS (SELECT trim(item_no, $blanks) AS item FROM old_product),
orphans(child_column, missing_value) AS (
    SELECT 'old_product.unit', unit::VARCHAR FROM old_product ANTI JOIN old_lookup ON kind = 'unit' AND id = unit
    UNION ALL SELECT 'old_product.category', category::VARCHAR
    FROM old_product ANTI JOIN old_lookup ON kind = 'category' AND id = category
    UNION ALL SELECT 'old_product_entry.producer', producer::VARCHAR
    FROM old_product_entry ANTI JOIN old_producer p ON p.id = producer
    UNION ALL SELECT 'old_product_entry.product', trim(product, $blanks)
    FROM old_product_entry ANTI JOIN items ON item = trim(product, $blanks)
    UNION ALL SELECT 'old_shipping.item_no', trim(item_no, $blanks)
    FROM old_shipping ANTI JOIN items ON item = trim(item_no, $blanks)
)
SELECT *, count(*) AS row_count FROM orphans WHERE missing_value IS NOT NULL GROUP BY ALL
