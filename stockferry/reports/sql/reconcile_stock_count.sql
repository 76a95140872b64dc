WITH counts AS (
    SELECT item_no, file_name, sum(qty)::DECIMAL(28, 3) AS counted
    FROM (
        SELECT trim(code, $blanks) AS item_no, file_name, qty
        FROM ($typed_sheet_lines)
        WHERE qty IS NOT NULL
        QUALIFY file_name = first(file_name) OVER (PARTITION BY item_no ORDER BY file_time DESC, row_no DESC)
    )
    GROUP BY ALL
),
books AS (SELECT trim(product_id, $blanks) AS item_no, coalesce(sum(quantity), 0) AS booked
          FROM new_inventory GROUP BY 1)
SELECT item_no, file_name, counted, booked, counted - booked AS difference,
       CASE WHEN counted IS NULL THEN 'not_counted' WHEN booked IS NULL THEN 'not_booked'
            WHEN counted > booked THEN 'surplus' WHEN counted < booked THEN 'short' ELSE 'equal' END AS status
FROM counts FULL JOIN books USING (item_no)
WHERE item_no <> ''
