SELECT id AS source_id,
       (SELECT coalesce(max(id), 0) FROM new_lookup WHERE kind = 'unit') + row_number() OVER (ORDER BY o.id) AS id,
       trim(name, $blanks) AS unit_code, trim(name, $blanks) AS unit_name, $audit
FROM old_lookup o
WHERE kind = 'unit' AND name IS NOT NULL
  AND trim(name, $blanks) NOT IN (SELECT trim(name, $blanks) FROM new_lookup WHERE kind = 'unit')
