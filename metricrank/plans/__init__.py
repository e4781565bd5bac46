"""Predefined jobs over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``sources.tables`` lists the tables in a data directory. Jobs that write output use a new directory
under ``spark.checkpoint.dir``. To customise paths or parameters, call the underlying functions
directly.

A constant ending in ``_SQL`` defines the expected result of the preceding job in plain DuckDB SQL.
It is a slow reference implementation that the tests compare the job against.
"""
