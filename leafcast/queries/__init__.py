"""Predefined reporting queries over a warehouse directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that can be expressed in
plain SQL have a matching ``*_SQL`` constant in the DuckDB dialect, and the tests compare the
results of the two.
"""
