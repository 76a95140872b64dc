WITH receipts AS (
    SELECT id, product,
           CASE WHEN product IS NULL THEN 'null_key'
                WHEN id || '__' || product IN (SELECT bill_code FROM new_batch_entry) OR producer IS NULL THEN NULL
                WHEN producer NOT IN (SELECT id FROM old_producer WHERE producer_name IS NOT NULL) THEN 'no_producer'
           END AS reason
    FROM old_product_entry
),
shipments AS (
    SELECT id, item_no,
           CASE WHEN item_no IS NULL THEN 'null_key'
                WHEN id || '__' || item_no NOT IN (SELECT batch_code FROM ($load_shipment_headers)) THEN 'bad_status'
           END AS reason
    FROM old_shipping
),
stocked AS (SELECT product_id FROM new_inventory UNION SELECT product FROM receipts WHERE reason IS NULL)
SELECT CASE kind WHEN 'unit' THEN 'units' ELSE 'categories' END AS step, id::VARCHAR AS source_key, 'null_key' AS reason
FROM old_lookup WHERE name IS NULL AND kind IN ('unit', 'category')
UNION ALL SELECT 'producers', id::VARCHAR, 'null_key' FROM old_producer WHERE producer_name IS NULL
UNION ALL SELECT 'clients', NULL, 'null_key' FROM old_client WHERE client_name IS NULL
UNION ALL SELECT 'products', NULL, 'null_key' FROM old_product WHERE item_no IS NULL
UNION ALL
SELECT 'products', item_no, 'no_category'
FROM old_product
WHERE item_no IS NOT NULL AND trim(item_no, $blanks) NOT IN (SELECT trim(item_no, $blanks) FROM new_product)
  AND NOT EXISTS (SELECT 1 FROM old_lookup l WHERE kind = 'category' AND id = category AND l.name IS NOT NULL)
UNION ALL SELECT 'receipt_headers', id::VARCHAR, reason FROM receipts WHERE reason IS NOT NULL
UNION ALL SELECT 'receipt_details', id::VARCHAR, 'no_header' FROM receipts WHERE reason IS NOT NULL
UNION ALL SELECT 'shipment_headers', id::VARCHAR, reason FROM shipments WHERE reason IS NOT NULL
UNION ALL SELECT 'shipment_details', id::VARCHAR, 'no_header' FROM shipments WHERE reason IS NOT NULL
UNION ALL
SELECT 'shipment_details', id::VARCHAR, 'no_inventory'
FROM shipments WHERE reason IS NULL AND item_no NOT IN (SELECT product_id FROM stocked)
