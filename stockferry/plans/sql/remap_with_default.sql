SELECT item_no, unit, coalesce(new_id, (SELECT id FROM new_lookup WHERE kind = 'unit' AND code = 'none')) AS unit_id
FROM old_product LEFT JOIN ($build_id_crosswalk) ON entity = 'unit' AND old_id = unit
