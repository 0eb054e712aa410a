"""Ready-to-run queries: each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that write data do so in a new warehouse under ``spark.checkpoint.dir``, and return the
rows read back from it. The ``sql`` directory holds the equivalent queries in DuckDB SQL.
"""
