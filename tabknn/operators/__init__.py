"""General-purpose DataFrame operators: cleaning, joins, splits, scaling and statistics."""
