"""DataFrame -> DataFrame operators: columns, filters, reshaping, joins, aggregates."""
