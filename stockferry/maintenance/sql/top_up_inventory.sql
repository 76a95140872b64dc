WITH unbooked AS (
    SELECT product AS product_id, count(*) AS receipts, coalesce(sum(quantity), 0)::DECIMAL(28, 3) AS added
    FROM ($missing_rows) WHERE product IS NOT NULL GROUP BY product
)
SELECT product_id, id AS old_id, receipts, added, (coalesce(quantity, 0) + added)::DECIMAL(38, 3) AS quantity,
       coalesce(version + 1, 0) AS version
FROM unbooked LEFT JOIN (SELECT DISTINCT ON (product_id) * FROM new_inventory ORDER BY id) USING (product_id)
