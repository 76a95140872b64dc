WITH categories AS (SELECT trim(item_no, $blanks) AS item, min(category) AS category FROM old_product GROUP BY 1),
purchases AS (
    SELECT category, producer, producer_name, count(*) AS receipts, count(DISTINCT item) AS items,
           sum(cost_price::DECIMAL(19, 2) * quantity) AS spend
    FROM old_product_entry JOIN categories ON item = trim(product, $blanks) JOIN old_producer p ON p.id = producer
    WHERE category IS NOT NULL AND cost_price IS NOT NULL AND quantity IS NOT NULL
    GROUP BY ALL
)
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY spend DESC, producer))::INTEGER AS place,
       producer, producer_name, receipts, items, spend
FROM purchases
QUALIFY place <= 5
