SELECT e.id AS receipt_id, e.id || '__' || product AS batch_code, product, quantity, cost_price, producer_name,
       n.id AS new_producer_id, p.name AS product_name, category_id, unit_id
FROM old_product_entry e
LEFT JOIN old_producer o ON o.id = e.producer
LEFT JOIN new_party n ON n.kind = 'producer' AND n.name = producer_name
LEFT JOIN new_product p ON item_no = product
