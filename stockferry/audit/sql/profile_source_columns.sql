SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       CASE WHEN is_text THEN count(*) FILTER (cell = '') END AS empty_count,
       CASE WHEN is_text THEN count(*) FILTER (cell <> trim(cell, $blanks)) END AS padded_count,
       CASE WHEN is_text THEN max(length(cell)) END AS max_length
FROM ($legacy_cells)
GROUP BY table_name, column_name, is_text
