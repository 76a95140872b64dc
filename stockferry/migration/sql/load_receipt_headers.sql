WITH ids AS (
    SELECT o.id AS producer, min(n.id) AS producer_id
    FROM old_producer o JOIN new_party n ON n.kind = 'producer' AND trim(producer_name, $blanks) = trim(name, $blanks)
    GROUP BY ALL
)
SELECT e.id || '__' || product AS bill_code,
       (SELECT coalesce(max(id), 0) FROM new_batch_entry) + row_number() OVER (ORDER BY e.id) AS id,
       (cost_price::DECIMAL(19, 2) * quantity)::DECIMAL(37, 5) AS bill_total, producer_id, $audit
FROM old_product_entry e LEFT JOIN ids USING (producer)
WHERE product IS NOT NULL AND (producer IS NULL OR producer_id IS NOT NULL)
  AND e.id || '__' || product NOT IN (SELECT bill_code FROM new_batch_entry)
