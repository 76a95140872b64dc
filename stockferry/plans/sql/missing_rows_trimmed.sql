SELECT * FROM old_product o ANTI JOIN new_product n ON trim(o.item_no, $blanks) = trim(n.item_no, $blanks)
