SELECT code, arg_min(particular, row_no) AS name, arg_min(area, row_no) AS area, arg_min(rate, row_no) AS selling_price
FROM ($typed_sheet_lines)
WHERE code IS NOT NULL
GROUP BY code
