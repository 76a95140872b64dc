WITH keyed(table_name, key_column, cell) AS (
    SELECT 'stock_sheet', 'code', nullif(code, '') FROM stock_sheet
    UNION ALL SELECT 'old_product', 'item_no', item_no FROM old_product
    UNION ALL SELECT 'old_producer', 'producer_name', producer_name FROM old_producer
    UNION ALL SELECT 'old_client', 'client_name', client_name FROM old_client
    UNION ALL SELECT 'new_product', 'item_no', item_no FROM new_product
    UNION ALL SELECT 'new_batch_entry', 'bill_code', bill_code FROM new_batch_entry
    UNION ALL SELECT 'new_inventory', 'product_id', product_id FROM new_inventory
)
SELECT table_name, key_column, count(*) AS row_count, count(*) - count(cell) AS null_keys,
       count(DISTINCT cell) AS distinct_keys, count(DISTINCT cell) FILTER (copies > 1) AS repeated_keys,
       count(cell) = count(DISTINCT cell) AS is_unique
FROM (SELECT *, count(*) OVER (PARTITION BY table_name, cell) AS copies FROM keyed)
GROUP BY ALL
