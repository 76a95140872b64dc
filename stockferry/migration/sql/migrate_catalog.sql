WITH categories AS (
    SELECT DISTINCT ON (name) *
    FROM (
        SELECT id, code, trim(name, $blanks) AS name, false AS is_new FROM new_lookup WHERE kind = 'category'
        UNION ALL
        SELECT id, category_code, name, true FROM ($load_categories)
    )
    ORDER BY id
)
SELECT trim(item_no, $blanks) AS item_no, p.name, c.name AS category_name, c.code AS category_code,
       trim(coalesce(u.name, (SELECT name FROM new_lookup WHERE kind = 'unit' AND code = 'none')), $blanks)
           AS unit_name,
       is_new AS new_category
FROM old_product p
JOIN old_lookup o ON o.kind = 'category' AND o.id = p.category
JOIN categories c ON c.name = trim(o.name, $blanks)
LEFT JOIN old_lookup u ON u.kind = 'unit' AND u.id = p.unit
WHERE item_no IS NOT NULL AND trim(item_no, $blanks) NOT IN (SELECT trim(item_no, $blanks) FROM new_product)
