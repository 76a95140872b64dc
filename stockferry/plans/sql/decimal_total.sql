SELECT id, cost_price, quantity, (cost_price::DECIMAL(19, 2) * quantity)::DECIMAL(37, 5) AS bill_total
FROM old_product_entry
