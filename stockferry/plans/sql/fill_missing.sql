SELECT id, coalesce(selling_price, 0) AS selling_price, selling_price IS NULL AS was_missing FROM old_shipping
