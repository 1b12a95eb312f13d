"""DataFrame operators: validation, typed records, aggregation and windows."""
