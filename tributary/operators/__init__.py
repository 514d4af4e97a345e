"""DataFrame operators: rows, joins, aggregates, ranking and event-time windows."""
