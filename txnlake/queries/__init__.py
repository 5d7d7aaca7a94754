"""Reports and jobs exposed as ``query(spark, data_dir)`` over a directory of input tables.

Inputs are read-only. Each job runs in a new directory under ``spark.checkpoint.dir``, and its
output is read back from there and returned. Queries that can be expressed in SQL have a DuckDB
reference query in an adjacent constant, and the tests compare the two results.
"""
