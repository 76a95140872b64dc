SELECT product FROM old_product_entry WHERE product IS NOT NULL EXCEPT SELECT product_id FROM new_inventory
