SELECT 'new_product' AS table_name, 'description' AS column_name, item_no AS row_key, description AS old_value,
       replace(description, '''''', '''') AS new_value
FROM new_product WHERE contains(description, '''''')
UNION ALL SELECT 'new_product', 'name', item_no, name, NULL FROM new_product WHERE name IN ('nan', 'None')
UNION ALL SELECT 'new_inventory', 'area', id::VARCHAR, area, NULL FROM new_inventory WHERE area IN ('nan', 'None')
