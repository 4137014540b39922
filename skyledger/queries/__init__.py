"""Built-in queries. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

To query a live warehouse, pass ``warehouse.over(landed)`` instead of the directory. Queries that run a
job use a sandbox copy of the tables under ``spark.checkpoint.dir`` and return the job's output; the
source is never modified. Each module has a matching ``*_sql.py`` with equivalent DuckDB SQL, which the
tests use as an independent reference implementation.
"""
