SELECT id AS source_id,
       (SELECT coalesce(max(id), 0) FROM new_party WHERE kind = 'producer') + row_number() OVER (ORDER BY o.id) AS id,
       trim(producer_name, $blanks) AS name, lower(replace(trim(producer_name, $blanks), ' ', '-')) AS code,
       trim(address, $blanks) AS address, trim(contact_no, $blanks) AS contact_info,
       trim(producer_desc, $blanks) AS description, $audit
FROM old_producer o
WHERE producer_name IS NOT NULL
  AND trim(producer_name, $blanks) NOT IN (SELECT trim(name, $blanks) FROM new_party WHERE kind = 'producer')
