WITH texts AS (
    SELECT trim(item_no, $blanks) AS item,
           string_split_regex(trim(lower(concat(name, ' ', description)), $blanks), $blank_run) AS words
    FROM old_product WHERE item_no IS NOT NULL
),
triples AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS size
    FROM (SELECT DISTINCT item, array_to_string(words[i:i + 2], ' ') AS triple
          FROM (SELECT *, unnest(range(1, len(words) - 1)) AS i FROM texts))
    QUALIFY size >= 8
)
SELECT a.item AS item_a, b.item AS item_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM triples a JOIN triples b ON a.triple = b.triple AND a.item < b.item
GROUP BY a.item, b.item, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
