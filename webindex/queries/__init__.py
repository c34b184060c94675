"""Named queries over a data directory that stores the standard tables as ``<table>.parquet``.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job never modify
the data directory; they publish to scratch paths under ``spark.checkpoint.dir``.

Where a result can be expressed in plain SQL, the ``<NAME>_SQL`` constant next to the query holds
the equivalent DuckDB statement, which the tests use as a reference.
"""
