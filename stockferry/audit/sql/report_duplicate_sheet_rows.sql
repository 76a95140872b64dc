SELECT row_no, code, area, particular, qty, rate, count(*) OVER (PARTITION BY code) AS occurrences
FROM stock_sheet
WHERE code <> ''
QUALIFY occurrences > 1
