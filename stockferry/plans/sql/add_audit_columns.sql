SELECT *, $audit FROM old_producer
