SELECT row_no, file_name, file_time, nullif(code, '') AS code, nullif(area, '') AS area,
       nullif(particular, '') AS particular,
       CASE WHEN regexp_full_match(trim(qty, $blanks), '-?[0-9]{1,12}(\.[0-9]{1,3})?')
            THEN trim(qty, $blanks)::DECIMAL(18, 3) END AS qty,
       CASE WHEN regexp_full_match(trim(rate, $blanks), '-?[0-9]{1,12}(\.[0-9]{1,2})?')
            THEN trim(rate, $blanks)::DECIMAL(18, 2) END AS rate
FROM stock_sheet
