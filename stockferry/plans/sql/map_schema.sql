SELECT name, billing_address, false AS is_producer, country, description, shipping_address, $audit FROM ($load_clients)
