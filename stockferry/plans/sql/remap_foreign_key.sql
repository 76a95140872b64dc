SELECT id, producer, new_id AS producer_id
FROM old_product_entry LEFT JOIN ($build_id_crosswalk) ON entity = 'producer' AND old_id = producer
