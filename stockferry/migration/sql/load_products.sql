WITH ids AS (
    SELECT o.kind, o.id AS old_id, min(n.id) AS new_id
    FROM old_lookup o JOIN new_lookup n ON o.kind = n.kind AND trim(o.name, $blanks) = trim(n.name, $blanks)
    GROUP BY ALL
)
SELECT trim(item_no, $blanks) AS item_no, c.new_id AS category_id,
       coalesce(trim(description, $blanks), '') AS description, trim(image_url, $blanks) AS image_url, name,
       coalesce(u.new_id, (SELECT id FROM new_lookup WHERE kind = 'unit' AND code = 'none')) AS unit_id, $audit
FROM old_product p
JOIN ids c ON c.kind = 'category' AND c.old_id = p.category
LEFT JOIN ids u ON u.kind = 'unit' AND u.old_id = p.unit
WHERE item_no IS NOT NULL AND trim(item_no, $blanks) NOT IN (SELECT trim(item_no, $blanks) FROM new_product)
