SELECT e.id AS receipt_id, e.id || '__' || product AS bill_code,
       (SELECT coalesce(max(id), 0) FROM new_batch_entry) + row_number() OVER (ORDER BY e.id) AS id
FROM old_product_entry e
WHERE product IS NOT NULL AND e.id || '__' || product NOT IN (SELECT bill_code FROM new_batch_entry)
