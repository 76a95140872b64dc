WITH items AS (SELECT DISTINCT trim(item_no, $blanks) AS item FROM old_product WHERE item <> ''),
codes AS (SELECT DISTINCT code, lower(trim(code, $blanks)) AS typed FROM stock_sheet WHERE code <> ''),
near AS (
    SELECT code, item, levenshtein(typed, lower(item))::INTEGER AS edits
    FROM codes LEFT JOIN items ON levenshtein(typed, lower(item)) <= 1
    WHERE code NOT IN (SELECT item FROM items)
)
SELECT code, first(item ORDER BY edits, item) AS suggestion, min(edits) AS distance, count(item) AS candidates
FROM near
GROUP BY code
