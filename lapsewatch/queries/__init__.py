"""Predefined queries over a directory of retail tables.

Every query takes `(spark, data_dir)` and returns a DataFrame. Queries that write output use a
scratch directory and never modify `data_dir`. Where a query can be expressed in plain SQL, its
DuckDB equivalent is defined below it as `<NAME>_SQL`, and the tests compare the two results.
"""
