SELECT code, count(*) AS line_count, coalesce(sum(qty), 0)::DECIMAL(28, 3) AS quantity
FROM ($typed_sheet_lines)
WHERE code IS NOT NULL
GROUP BY code
