"""DataFrame operators: profiling, filters, cleaning, joins and aggregates,
rankings, exact sampling, constraint checks and incremental changes."""
