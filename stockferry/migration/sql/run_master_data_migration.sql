WITH steps(step_no, step, rows_before, appended) AS (
    VALUES
        (1, 'units', (SELECT count(*) FROM new_lookup WHERE kind = 'unit'), (SELECT count(*) FROM ($load_units))),
        (2, 'categories', (SELECT count(*) FROM new_lookup WHERE kind = 'category'),
         (SELECT count(*) FROM ($load_categories))),
        (3, 'products', (SELECT count(*) FROM new_product), (SELECT count(*) FROM ($migrate_catalog))),
        (4, 'producers', (SELECT count(*) FROM new_party WHERE kind = 'producer'),
         (SELECT count(*) FROM ($load_producers))),
        (5, 'clients', (SELECT count(*) FROM new_party WHERE kind = 'client'), (SELECT count(*) FROM ($load_clients)))
),
producers AS (SELECT name FROM new_party WHERE kind = 'producer' UNION ALL SELECT name FROM ($load_producers)),
products AS (SELECT item_no FROM new_product UNION ALL SELECT item_no FROM ($migrate_catalog))
SELECT step_no, step, rows_before, rows_before + appended AS rows_after FROM steps
UNION ALL
SELECT 6, 'enriched_receipts', (SELECT count(*) FROM old_product_entry), count(*)
FROM old_product_entry e
LEFT JOIN old_producer o ON o.id = e.producer
LEFT JOIN producers ON name = producer_name
LEFT JOIN products ON item_no = product
