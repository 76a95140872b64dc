WITH checked(child_column, reference, resolves) AS (
    SELECT 'new_product.unit_id', unit_id::VARCHAR, unit_id IN (SELECT id FROM new_lookup WHERE kind = 'unit')
    FROM new_product
    UNION ALL
    SELECT 'new_product.category_id', category_id::VARCHAR,
           category_id IN (SELECT id FROM new_lookup WHERE kind = 'category')
    FROM new_product
    UNION ALL
    SELECT 'new_batch_entry.producer_id', producer_id::VARCHAR,
           producer_id IN (SELECT id FROM new_party WHERE kind = 'producer')
    FROM new_batch_entry
    UNION ALL
    SELECT 'new_inventory.product_id', product_id, product_id IN (SELECT item_no FROM new_product) FROM new_inventory
    UNION ALL
    SELECT 'prior_batch_detail.batch_entry_id', batch_entry_id::VARCHAR,
           batch_entry_id IN (SELECT id FROM new_batch_entry)
    FROM prior_batch_detail
    UNION ALL
    SELECT 'prior_batch_detail.product_id', product_id, product_id IN (SELECT item_no FROM new_product)
    FROM prior_batch_detail
    UNION ALL
    SELECT 'prior_shipping_detail.shipping_id', shipping_id::VARCHAR, shipping_id IN (SELECT id FROM prior_shipping)
    FROM prior_shipping_detail
    UNION ALL
    SELECT 'prior_shipping_detail.shipping_product_id', shipping_product_id::VARCHAR,
           shipping_product_id IN (SELECT id FROM new_inventory)
    FROM prior_shipping_detail
)
SELECT child_column, count(*) AS row_count, count(*) - count(reference) AS null_rows,
       count(reference) FILTER (NOT resolves) AS dangling_rows, dangling_rows = 0 AS is_intact
FROM checked
GROUP BY child_column
