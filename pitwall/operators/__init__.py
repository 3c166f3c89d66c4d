"""General DataFrame operators: deduplication, dense numbering, ranking and data-quality checks."""
