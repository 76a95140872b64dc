WITH legacy AS (
    SELECT kind, id, name FROM old_lookup WHERE kind IN ('unit', 'category')
    UNION ALL SELECT 'producer', id, producer_name FROM old_producer
),
target AS (
    SELECT kind, id, name FROM new_lookup WHERE kind IN ('unit', 'category')
    UNION ALL SELECT kind, id, name FROM new_party WHERE kind = 'producer'
)
SELECT o.kind AS entity, o.id AS old_id, trim(o.name, $blanks) AS name, min(n.id) AS new_id, count(n.id) AS candidates
FROM legacy o LEFT JOIN target n ON o.kind = n.kind AND trim(o.name, $blanks) = trim(n.name, $blanks)
GROUP BY ALL
