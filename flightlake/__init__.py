"""Flight punctuality warehouse and analytics on Apache Spark.

The packages build on each other in this order:

* ``functions``: column expressions for dates, times, delays and text.
* ``sources``: reading and writing files, archives, tables and databases.
* ``operators`` and ``models``: transformations and ML models that take and return DataFrames.
* ``jobs`` and ``streaming``: batch and streaming jobs that write tables.
* ``plans``: named queries that run over a directory of input tables.
"""
