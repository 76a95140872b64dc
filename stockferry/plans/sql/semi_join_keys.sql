SELECT * FROM old_shipping WHERE item_no IN (SELECT product_id FROM new_inventory)
