WITH files AS (
    SELECT file_name, count(*) AS line_count, min(row_no) AS first_row,
           list_sort(list([coalesce(code, ''), coalesce(area, ''), coalesce(particular, ''), coalesce(qty, ''),
                           coalesce(rate, '')])) AS lines
    FROM stock_sheet
    GROUP BY file_name
)
SELECT file_name, line_count, first(file_name) OVER (PARTITION BY lines ORDER BY first_row) AS original_file,
       original_file <> file_name AS is_resent
FROM files
