SELECT batch_code, row_number() OVER (ORDER BY s.id) AS id, h.id AS shipping_id, shipping_status_id,
       i.id AS shipping_product_id, quantity AS shipping_quantity, coalesce(selling_price, 0) AS selling_price, $audit
FROM old_shipping s
JOIN ($load_shipment_headers) h ON batch_code = s.id || '__' || item_no
JOIN (SELECT product_id, min(id) AS id FROM new_inventory GROUP BY product_id) i ON product_id = item_no
