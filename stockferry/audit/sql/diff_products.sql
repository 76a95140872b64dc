WITH s AS (
    SELECT trim(item_no, $blanks) AS item_no, count(*) AS n, min(name) AS name,
           min(coalesce(trim(description, $blanks), '')) AS description, min(trim(image_url, $blanks)) AS image_url
    FROM old_product WHERE item_no IS NOT NULL GROUP BY 1
),
t AS (
    SELECT trim(item_no, $blanks) AS item_no, count(*) AS n, min(name) AS name, min(description) AS description,
           min(image_url) AS image_url
    FROM new_product GROUP BY 1
),
compared AS (
    SELECT item_no, coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows,
           CASE WHEN s.n = 1 AND t.n = 1 THEN s.name IS DISTINCT FROM t.name END AS name_differs,
           CASE WHEN s.n = 1 AND t.n = 1 THEN s.description IS DISTINCT FROM t.description END AS description_differs,
           CASE WHEN s.n = 1 AND t.n = 1 THEN s.image_url IS DISTINCT FROM t.image_url END AS image_differs
    FROM s FULL JOIN t USING (item_no)
)
SELECT item_no, source_rows, target_rows,
       CASE WHEN target_rows = 0 THEN 'source_only' WHEN source_rows = 0 THEN 'target_only'
            WHEN source_rows > 1 OR target_rows > 1 THEN 'ambiguous'
            WHEN name_differs OR description_differs OR image_differs THEN 'changed' ELSE 'same' END AS status,
       name_differs, description_differs, image_differs
FROM compared
