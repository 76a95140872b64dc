SELECT table_name, column_name, count(*) AS row_count, count(*) FILTER (coalesce(cell, '') = '') AS empty_count,
       CASE WHEN is_text THEN coalesce(sum(length(cell)), 0)::BIGINT END AS text_length
FROM ($legacy_cells)
GROUP BY table_name, column_name, is_text
