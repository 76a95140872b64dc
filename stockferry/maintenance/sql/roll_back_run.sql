WITH headers AS (SELECT * FROM new_batch_entry WHERE date_created::DATE <> '2023-11-20' OR version <> 0),
stock AS (SELECT * FROM new_inventory WHERE date_created::DATE <> '2023-11-20' OR version <> 0),
all_rows(table_name, date_created, version, referenced) AS (
    SELECT 'new_batch_entry', date_created, version, false FROM new_batch_entry
    UNION ALL SELECT 'new_inventory', date_created, version, false FROM new_inventory
    UNION ALL SELECT 'new_product', date_created, version, item_no IN (SELECT product_id FROM stock) FROM new_product
    UNION ALL
    SELECT 'new_party', date_created, version, kind = 'producer' AND EXISTS (FROM headers WHERE producer_id = p.id)
    FROM new_party p
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (in_run AND version = 0 AND NOT referenced) AS deleted,
       count(*) FILTER (in_run AND version <> 0) AS kept_edited,
       count(*) FILTER (in_run AND version = 0 AND referenced) AS kept_referenced, rows_before - deleted AS rows_after
FROM (SELECT *, date_created::DATE = '2023-11-20' AS in_run FROM all_rows)
GROUP BY table_name
