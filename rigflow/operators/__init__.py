"""DataFrame operators: cleaning, ordering, repair, joins, aggregation, fitting and reports."""
