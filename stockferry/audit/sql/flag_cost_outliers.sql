WITH costs AS (
    SELECT id, trim(product, $blanks) AS item_no, cost_price FROM old_product_entry WHERE cost_price > 0
),
medians AS (
    SELECT item_no, list(cost_price ORDER BY cost_price)[(count(*) + 1) // 2] AS median_cost
    FROM costs GROUP BY item_no HAVING count(*) >= 5
)
SELECT id, item_no, cost_price, median_cost, CASE WHEN cost_price > median_cost THEN 'high' ELSE 'low' END AS direction
FROM costs JOIN medians USING (item_no)
WHERE cost_price >= 5 * median_cost::DECIMAL(20, 2) OR 5 * cost_price::DECIMAL(20, 2) <= median_cost
