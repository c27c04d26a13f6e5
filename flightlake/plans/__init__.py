"""Named queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Each subject area is a subpackage with its queries in ``queries.py``. An adjacent ``.sql`` file
provides an independent reference implementation in DuckDB SQL, and the tests compare the results.

Queries never modify the data directory. Those that write take a ``target`` directory, where a
rerun overwrites or resumes their output. It defaults to a new directory under
``spark.checkpoint.dir``.
"""
