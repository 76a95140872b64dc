SELECT code AS item_no, (SELECT id FROM new_lookup l WHERE kind = 'category' AND l.code = 'none') AS category_id,
       '' AS description, '' AS image_url, name,
       (SELECT id FROM new_lookup l WHERE kind = 'unit' AND l.code = 'none') AS unit_id, $audit
FROM ($group_first)
WHERE code NOT IN (SELECT item_no FROM new_product)
