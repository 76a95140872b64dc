WITH compared AS (
    SELECT p.*, s AS source,
           s.id IS NOT NULL AND (s.address IS DISTINCT FROM p.address OR s.contact_info IS DISTINCT FROM p.contact_info
                                 OR s.description IS DISTINCT FROM p.description) AS changed
    FROM new_party p
    LEFT JOIN (SELECT DISTINCT ON (name) * FROM ($strip_text) ORDER BY id DESC) s ON s.name = trim(p.name, $blanks)
    WHERE kind = 'producer'
)
SELECT id, 1 AS revision, name, address, contact_info, description, date_created AS valid_from,
       CASE WHEN changed THEN $run_time END AS valid_to
FROM compared
UNION ALL
SELECT id, 2, name, source.address, source.contact_info, source.description, $run_time, NULL FROM compared WHERE changed
