WITH source AS (
    SELECT trim(item_no, $blanks) AS item, name, coalesce(trim(description, $blanks), '') AS description,
           trim(image_url, $blanks) AS image_url
    FROM old_product
    QUALIFY count(*) OVER (PARTITION BY item) = 1
),
compared AS (
    SELECT t.*, s AS source,
           item IS NOT NULL AND (s.name IS DISTINCT FROM t.name OR s.description IS DISTINCT FROM t.description
                                 OR s.image_url IS DISTINCT FROM t.image_url) AS changed
    FROM new_product t LEFT JOIN source s ON item = trim(item_no, $blanks)
)
SELECT * EXCLUDE (source, changed), 'kept' AS action FROM compared WHERE NOT changed
UNION ALL
SELECT item_no, category_id, source.description, source.image_url, source.name, unit_id, version + 1, date_created,
       $run_time, 'updated'
FROM compared WHERE changed
UNION ALL
SELECT *, 'inserted' FROM ($load_products)
