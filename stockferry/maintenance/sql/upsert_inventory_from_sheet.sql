WITH counted AS (SELECT * FROM ($group_sum) JOIN ($group_first) USING (code)),
stock AS (
    SELECT *, CASE WHEN id = min(id) OVER (PARTITION BY product_id) THEN product_id END AS code FROM new_inventory
),
merged AS (
    SELECT product_id, id, version, last_updated, coalesce(c.quantity, i.quantity) AS new_quantity,
           coalesce(c.selling_price, i.selling_price) AS new_price, coalesce(c.area, i.area) AS new_area,
           new_quantity IS DISTINCT FROM i.quantity OR new_price IS DISTINCT FROM i.selling_price
               OR new_area IS DISTINCT FROM i.area AS changed
    FROM stock i LEFT JOIN counted c USING (code)
)
SELECT product_id, id AS old_id, new_quantity AS quantity, new_price AS selling_price, new_area AS area,
       version + changed::BIGINT AS version, CASE WHEN changed THEN $run_time ELSE last_updated END AS last_updated,
       CASE WHEN changed THEN 'updated' ELSE 'kept' END AS action
FROM merged
UNION ALL
SELECT code, NULL, quantity, selling_price, area, 0, $run_time, 'inserted'
FROM counted WHERE code NOT IN (SELECT product_id FROM new_inventory)
