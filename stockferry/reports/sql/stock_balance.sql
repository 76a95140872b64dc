SELECT trim(item, $blanks) AS item_no,
       coalesce(sum(quantity) FILTER (is_receipt), 0)::DECIMAL(28, 3) AS received,
       coalesce(sum(quantity) FILTER (status = 'accepted'), 0)::DECIMAL(28, 3) AS shipped,
       coalesce(sum(quantity) FILTER (status = 'pending'), 0)::DECIMAL(28, 3) AS reserved,
       (received - shipped)::DECIMAL(38, 3) AS on_hand, on_hand - reserved AS available
FROM (
    SELECT product AS item, quantity, true AS is_receipt, NULL AS status FROM old_product_entry
    UNION ALL SELECT item_no, quantity, false, shipping_status FROM old_shipping
)
WHERE item IS NOT NULL
GROUP BY 1
