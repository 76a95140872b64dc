WITH headers AS (
    SELECT bill_code, min(id) AS batch_entry_id, false AS new_header FROM new_batch_entry GROUP BY bill_code
    UNION ALL
    SELECT bill_code, id, true FROM ($load_receipt_headers)
)
SELECT bill_code, row_number() OVER (ORDER BY e.id) AS id, batch_entry_id, new_header, product AS product_id,
       cost_price, quantity, location_code, NULL::DECIMAL(18, 2) AS sale_price, selling_price, $audit
FROM old_product_entry e JOIN headers ON bill_code = e.id || '__' || product
