WITH clients AS (
    SELECT regexp_replace(lower(nfc_normalize(client_name)), $blank_run, '', 'g') AS match_key,
           nullif(trim(client_name, $blanks), '') AS name, nullif(trim(address, $blanks), '') AS address,
           nullif(trim(client_desc, $blanks), '') AS description
    FROM old_client
    WHERE match_key <> ''
),
votes AS (
    SELECT *, count(name) OVER (PARTITION BY match_key, name) AS for_name,
           count(address) OVER (PARTITION BY match_key, address) AS for_address,
           count(description) OVER (PARTITION BY match_key, description) AS for_description
    FROM clients
)
SELECT match_key, first(name ORDER BY for_name DESC, name) AS name,
       first(address ORDER BY for_address DESC, address) AS address,
       first(description ORDER BY for_description DESC, description) AS description, count(*) AS source_rows,
       EXISTS (FROM old_producer
               WHERE regexp_replace(lower(nfc_normalize(producer_name)), $blank_run, '', 'g') = match_key)
           AS is_producer
FROM votes
GROUP BY match_key
