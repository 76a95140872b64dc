SELECT coalesce(
           '''' || replace(replace(replace(replace(COLUMNS('item_no|name|description|image_url'), '\', '\\'),
                                           '''', ''''''), chr(10), '\n'), chr(13), '\r') || '''',
           'NULL'
       ),
       coalesce(unit::VARCHAR, 'NULL') AS unit, coalesce(category::VARCHAR, 'NULL') AS category
FROM old_product
