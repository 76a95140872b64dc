WITH target_cells AS (
    SELECT 'new_lookup.' || field AS field, cell FROM new_lookup UNPIVOT (cell FOR field IN (kind, code, name))
    UNION ALL SELECT 'new_product.' || field, cell
    FROM new_product UNPIVOT (cell FOR field IN (item_no, description, image_url, name))
    UNION ALL SELECT 'new_party.' || field, cell
    FROM new_party UNPIVOT (cell FOR field IN (kind, name, code, address, contact_info, description))
    UNION ALL SELECT 'new_batch_entry.bill_code', bill_code FROM new_batch_entry
    UNION ALL SELECT 'new_inventory.' || field, cell
    FROM new_inventory UNPIVOT (cell FOR field IN (product_id, area, comment))
),
sources AS (
    SELECT *, count(*) OVER (PARTITION BY source_column) AS source_values
    FROM (SELECT DISTINCT table_name || '.' || column_name AS source_column, trim(cell, $blanks) AS cell
          FROM ($legacy_cells) WHERE is_text)
    WHERE cell <> ''
),
targets AS (
    SELECT *, count(*) OVER (PARTITION BY target_column) AS target_values
    FROM (SELECT DISTINCT field AS target_column, trim(cell, $blanks) AS cell FROM target_cells)
    WHERE cell <> ''
)
SELECT source_column, target_column, count(*) AS shared_values, source_values, target_values,
       (row_number() OVER (PARTITION BY source_column ORDER BY count(*) DESC, target_column))::INTEGER AS place
FROM sources JOIN targets USING (cell)
GROUP BY source_column, target_column, source_values, target_values
