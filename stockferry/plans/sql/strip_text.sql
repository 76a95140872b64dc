SELECT id, trim(producer_name, $blanks) AS name, trim(address, $blanks) AS address,
       trim(contact_no, $blanks) AS contact_info, trim(producer_desc, $blanks) AS description
FROM old_producer
