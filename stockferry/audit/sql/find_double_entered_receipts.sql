WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY id) - row_number() OVER (
                  PARTITION BY product, producer, cost_price, selling_price, quantity, location_code ORDER BY id
              ) AS run
    FROM old_product_entry
)
SELECT min(id) AS first_id, max(id) AS last_id, count(*) AS copies, product,
       (quantity * (count(*) - 1))::DECIMAL(38, 3) AS surplus_quantity
FROM placed
GROUP BY product, producer, cost_price, selling_price, quantity, location_code, run
HAVING copies > 1
