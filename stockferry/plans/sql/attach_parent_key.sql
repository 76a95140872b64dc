SELECT e.id, e.id || '__' || product AS bill_code, min(h.id) AS batch_entry_id
FROM old_product_entry e LEFT JOIN new_batch_entry h ON h.bill_code = e.id || '__' || product
GROUP BY ALL
