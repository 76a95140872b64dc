WITH details AS (
    SELECT 'prior_batch_detail' AS table_name, id, batch_entry_id AS header_id, quantity, version,
           min(id) OVER (
               PARTITION BY batch_entry_id, product_id, cost_price, quantity, location_code, sale_price, selling_price
           ) AS kept_id
    FROM prior_batch_detail
    UNION ALL
    SELECT 'prior_shipping_detail', d.id, shipping_id, shipping_quantity, version,
           min(d.id) OVER (
               PARTITION BY shipping_id, shipping_quantity, selling_price, coalesce(oldest, shipping_product_id)
           )
    FROM prior_shipping_detail d
    LEFT JOIN (SELECT id, min(id) OVER (PARTITION BY product_id) AS oldest FROM new_inventory) i
           ON i.id = shipping_product_id
)
SELECT * EXCLUDE (version) FROM details WHERE header_id IS NOT NULL AND version = 0 AND id <> kept_id
