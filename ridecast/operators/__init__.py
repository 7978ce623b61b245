"""DataFrame-to-DataFrame operators: validation, checks, joins, reports, duplicates."""
