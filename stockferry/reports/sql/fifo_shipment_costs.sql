WITH supply AS (
    SELECT trim(product, $blanks) AS item, cost_price, sum(quantity) OVER (PARTITION BY item ORDER BY id) AS upper,
           upper - quantity AS lower
    FROM old_product_entry WHERE quantity > 0 AND cost_price IS NOT NULL
),
demand AS (
    SELECT id, trim(item_no, $blanks) AS item, quantity,
           sum(quantity) OVER (PARTITION BY item ORDER BY shipped_date NULLS LAST, id) AS upper,
           upper - quantity AS lower
    FROM old_shipping WHERE shipping_status = 'accepted' AND quantity > 0 AND item_no IS NOT NULL
),
taken AS (
    SELECT id, d.item, quantity, cost_price,
           CASE WHEN s.item IS NOT NULL THEN least(d.upper, s.upper) - greatest(d.lower, s.lower) END AS units
    FROM demand d LEFT JOIN supply s ON s.item = d.item AND s.lower < d.upper AND d.lower < s.upper
)
SELECT id, item AS item_no, quantity, coalesce(sum(units), 0)::DECIMAL(18, 3) AS covered,
       coalesce(sum(units * cost_price), 0) AS cost, count(units) AS receipts_used
FROM taken
GROUP BY ALL
