SELECT code, name, bool_or(side = 'source') AS in_source, bool_or(side = 'target') AS in_target,
       count(*) OVER (PARTITION BY code) AS name_count
FROM (
    SELECT code, trim(producer_name, $blanks) AS name, 'source' AS side FROM ($slug_code)
    UNION ALL SELECT code, trim(name, $blanks), 'target' FROM new_party WHERE kind = 'producer'
)
WHERE code IS NOT NULL
GROUP BY code, name
QUALIFY name_count > 1
