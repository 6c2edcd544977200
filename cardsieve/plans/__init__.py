"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a new
scratch directory; call the jobs directly to keep the output. Where a query can be expressed in
plain SQL, a matching ``<QUERY_NAME>_SQL`` constant holds the DuckDB reference query, and the tests
compare the two results.
"""
