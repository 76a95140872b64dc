SELECT item_no, bool_or(place = 1) AS in_catalog, bool_or(place = 2) AS in_receipts, bool_or(place = 3) AS in_shipments,
       bool_or(place = 4) AS in_sheet, bool_or(place = 5) AS in_target, bool_or(place = 6) AS in_inventory
FROM (
    SELECT item_no, 1 AS place FROM old_product
    UNION ALL SELECT product, 2 FROM old_product_entry
    UNION ALL SELECT item_no, 3 FROM old_shipping
    UNION ALL SELECT code, 4 FROM stock_sheet
    UNION ALL SELECT item_no, 5 FROM new_product
    UNION ALL SELECT product_id, 6 FROM new_inventory
)
WHERE item_no <> ''
GROUP BY item_no
