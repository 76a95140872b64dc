WITH sources AS (
    SELECT 'receipts' AS flow, id, product AS item_no, coalesce(quantity, 0) AS quantity FROM old_product_entry
    UNION ALL
    SELECT 'shipments', id, item_no, coalesce(quantity, 0) FROM old_shipping
), details AS (
    SELECT 'receipts' AS flow, d.id, product_id AS item_no, coalesce(quantity, 0) AS quantity, bill_code AS code
    FROM prior_batch_detail d LEFT JOIN new_batch_entry h ON h.id = batch_entry_id
    UNION ALL
    SELECT 'shipments', d.id, product_id, coalesce(shipping_quantity, 0), batch_code
    FROM prior_shipping_detail d
    LEFT JOIN prior_shipping h ON h.id = shipping_id
    LEFT JOIN new_inventory i ON i.id = shipping_product_id
), paired AS (
    SELECT coalesce(s.flow, d.flow) AS flow, coalesce(s.item_no, d.item_no) AS item_no,
           s.quantity::DECIMAL(38, 3) AS own, d.quantity AS stored,
           row_number() OVER (PARTITION BY s.flow, s.id ORDER BY d.id) AS place
    FROM sources s FULL JOIN details d ON d.flow = s.flow AND d.item_no = s.item_no AND code = s.id || '__' || s.item_no
)
SELECT flow, item_no,
       coalesce(sum(own) FILTER (place = 1), 0) AS source_quantity,
       coalesce(sum(own) FILTER (stored IS NULL), 0) AS unmigrated,
       coalesce(sum(stored - own) FILTER (place = 1), 0) AS changed,
       coalesce(sum(stored) FILTER (own IS NOT NULL AND place > 1), 0) AS repeated,
       coalesce(sum(stored) FILTER (own IS NULL), 0) AS target_only,
       coalesce(sum(stored), 0) AS target_quantity
FROM paired
GROUP BY flow, item_no
