SELECT 'receipt' AS kind, id, id || '__' || product AS code FROM old_product_entry
UNION ALL SELECT 'shipment', id, id || '__' || item_no FROM old_shipping
