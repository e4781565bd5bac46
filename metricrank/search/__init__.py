"""Vector search between two tables without a cross join."""
