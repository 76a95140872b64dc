WITH literals AS (
    SELECT source_id, coalesce(
               '''' || replace(replace(replace(replace(COLUMNS(* EXCLUDE (source_id))::VARCHAR, '\', '\\'),
                                               '''', ''''''), chr(10), '\n'), chr(13), '\r') || '''',
               'NULL'
           )
    FROM ($load_producers)
)
SELECT source_id,
       'insert into producer(version,address,code,contact_info,date_created,description,last_updated,name) values ('
           || concat_ws(',', 0, address, code, contact_info, date_created, description, last_updated, name) || ');'
           AS statement
FROM literals
