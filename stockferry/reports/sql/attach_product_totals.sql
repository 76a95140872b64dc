SELECT id, product, quantity, location_code, count(*) OVER same AS receipts,
       coalesce(sum(quantity) OVER same, 0)::DECIMAL(28, 3) AS total_quantity,
       arg_min(location_code, id) OVER same AS first_location
FROM old_product_entry
WHERE product IS NOT NULL
WINDOW same AS (PARTITION BY product)
