WITH items AS (
    SELECT trim(product, $blanks) AS item_no, sum(cost_price::DECIMAL(19, 2) * quantity) AS spend
    FROM old_product_entry WHERE product IS NOT NULL GROUP BY 1 HAVING spend > 0
)
SELECT item_no, spend, row_number() OVER ranking AS place, sum(spend) OVER ranking AS running_spend,
       CASE WHEN running_spend - spend < 0.8 * sum(spend) OVER () THEN 'A'
            WHEN running_spend - spend < 0.95 * sum(spend) OVER () THEN 'B' ELSE 'C' END AS abc_class
FROM items
WINDOW ranking AS (ORDER BY spend DESC, item_no)
