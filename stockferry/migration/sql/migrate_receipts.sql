SELECT product_id, (SELECT coalesce(max(id), 0) FROM new_inventory) + row_number() OVER (ORDER BY product_id) AS id,
       coalesce(sum(quantity), 0)::DECIMAL(28, 3) AS quantity, 0::DECIMAL(18, 2) AS selling_price,
       arg_min(location_code, d.id) AS area, '' AS comment, $audit
FROM ($load_receipt_details) d
WHERE product_id NOT IN (SELECT product_id FROM new_inventory)
GROUP BY product_id
