SELECT id AS source_id,
       (SELECT coalesce(max(id), 0) FROM new_lookup WHERE kind = 'category') + row_number() OVER (ORDER BY o.id) AS id,
       lower(replace(trim(name, $blanks), ' ', '-')) AS category_code, trim(name, $blanks) AS name, $audit
FROM old_lookup o
WHERE kind = 'category' AND name IS NOT NULL
  AND trim(name, $blanks) NOT IN (SELECT trim(name, $blanks) FROM new_lookup WHERE kind = 'category')
