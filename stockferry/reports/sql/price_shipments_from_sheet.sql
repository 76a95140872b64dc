WITH rates AS (
    SELECT DISTINCT ON (item, day) trim(code, $blanks) AS item, file_time::DATE AS day, row_no, rate
    FROM ($typed_sheet_lines)
    WHERE rate IS NOT NULL AND item <> ''
    ORDER BY file_time DESC, row_no DESC
)
SELECT id, arg_max(row_no, day) AS sheet_row_no, arg_max(rate, day) AS sheet_rate,
       coalesce(selling_price, sheet_rate, 0) AS price,
       CASE WHEN selling_price IS NOT NULL THEN 'own'
            WHEN sheet_rate IS NOT NULL THEN 'sheet' ELSE 'none' END AS price_source
FROM old_shipping LEFT JOIN rates ON item = trim(item_no, $blanks) AND day <= shipped_date
GROUP BY id, selling_price
