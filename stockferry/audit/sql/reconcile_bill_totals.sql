WITH bills AS (
    SELECT id, id || '__' || product AS bill_code,
           (cost_price::DECIMAL(19, 2) * quantity)::DECIMAL(37, 5) AS source_total
    FROM old_product_entry WHERE product IS NOT NULL
),
stored AS (SELECT bill_code, count(*) AS n, sum(bill_total) AS target_total FROM new_batch_entry GROUP BY bill_code)
SELECT bill_code,
       CASE WHEN n IS NULL THEN 'missing' WHEN id IS NULL THEN 'orphan' WHEN n > 1 THEN 'repeated'
            WHEN source_total IS DISTINCT FROM target_total THEN 'differs' END AS status,
       coalesce(n, 0) AS headers, source_total, target_total
FROM bills FULL JOIN stored USING (bill_code)
WHERE status IS NOT NULL
