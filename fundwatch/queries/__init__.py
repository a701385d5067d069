"""Predefined queries that run each job and operator on a data directory with standard arguments.

Each query takes ``(spark, data_dir)``, returns a DataFrame and doubles as a usage example.
``data_dir`` may also be a ``.toml`` file of table locations. Queries for a single report date
accept it as ``as_of``. Queries that write output use a new directory under
``spark.checkpoint.dir``.

Most queries have a matching ``..._SQL`` constant: an independent reference implementation in DuckDB
SQL, written for clarity rather than performance. The tests compare the two results.
"""
