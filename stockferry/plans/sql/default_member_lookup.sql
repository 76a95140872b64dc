SELECT item_no,
       EXISTS (FROM new_lookup WHERE kind = 'unit' AND code = 'none' AND id = unit_id) AS default_unit,
       EXISTS (FROM new_lookup WHERE kind = 'category' AND code = 'none' AND id = category_id) AS default_category
FROM new_product
WHERE unit_id IN (SELECT id FROM new_lookup WHERE kind = 'unit' AND code = 'none')
   OR category_id IN (SELECT id FROM new_lookup WHERE kind = 'category' AND code = 'none')
