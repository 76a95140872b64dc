WITH sources AS (
    SELECT kind, trim(raw, $blanks) AS name, regexp_replace(lower(nfc_normalize(name)), $blank_run, '', 'g') AS form,
           count(*) AS source_rows
    FROM (SELECT 'producer' AS kind, producer_name AS raw FROM old_producer
          UNION ALL SELECT 'client', client_name FROM old_client)
    GROUP BY 1, 2
),
targets AS (SELECT *, regexp_replace(lower(nfc_normalize(name)), $blank_run, '', 'g') AS form FROM new_party)
SELECT kind, s.name, source_rows, min(id) AS target_id, arg_min(t.name, id) AS target_name
FROM sources s JOIN targets t USING (kind, form)
WHERE form <> ''
GROUP BY kind, s.name, source_rows
HAVING bool_and(trim(t.name, $blanks) <> s.name)
