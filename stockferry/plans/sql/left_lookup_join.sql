SELECT s.id, item_no, i.id AS inventory_id FROM old_shipping s LEFT JOIN new_inventory i ON product_id = item_no
