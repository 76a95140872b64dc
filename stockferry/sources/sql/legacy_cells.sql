SELECT *, column_name NOT IN (
           'id', 'unit', 'category', 'producer', 'cost_price', 'selling_price', 'quantity', 'shipped_date'
       ) AS is_text
FROM (
    SELECT 'old_lookup' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM old_lookup) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'old_product', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM old_product) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'old_producer', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM old_producer) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'old_client', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM old_client) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'old_product_entry', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM old_product_entry)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'old_shipping', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM old_shipping) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
