WITH cells AS (
    SELECT *, first(cell) OVER (PARTITION BY code, field ORDER BY row_no) AS kept
    FROM (SELECT row_no, code, area, particular, rate::VARCHAR AS rate FROM ($typed_sheet_lines))
    UNPIVOT (cell FOR field IN (area, particular, rate))
    WHERE code IS NOT NULL
)
SELECT code, field, count(DISTINCT cell) AS distinct_values, min(row_no) AS kept_row_no,
       count(*) FILTER (cell <> kept) AS overruled_lines
FROM cells
GROUP BY code, field
HAVING distinct_values > 1
