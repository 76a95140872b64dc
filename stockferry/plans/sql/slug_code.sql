SELECT id, producer_name, lower(replace(trim(producer_name, $blanks), ' ', '-')) AS code FROM old_producer
