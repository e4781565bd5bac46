"""Spark SQL expression builders. They take and return SQL strings and do not access any data."""
