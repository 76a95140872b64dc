SELECT h.id AS header_id, bill_code, producer, trim(producer_name, $blanks) AS source_name, producer_id,
       trim(name, $blanks) AS target_name,
       CASE WHEN producer IS NULL THEN 'added' WHEN producer_id IS NULL THEN 'lost'
            WHEN source_name IS NULL OR target_name IS NULL THEN 'unresolved' ELSE 'differs' END AS status
FROM old_product_entry e
JOIN new_batch_entry h ON bill_code = e.id || '__' || product
LEFT JOIN old_producer o ON o.id = producer
LEFT JOIN new_party p ON kind = 'producer' AND p.id = producer_id
WHERE coalesce(producer, producer_id) IS NOT NULL AND NOT coalesce(source_name = target_name, false)
