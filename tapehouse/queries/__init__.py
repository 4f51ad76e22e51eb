"""Predefined queries. Each takes a SparkSession and a directory of landing and warehouse tables.

Queries never modify that directory. A query that runs a job does so in a sandbox on top of it and
returns the job's output. The ``*_sql`` modules define the equivalent queries in DuckDB SQL.
"""

from datetime import date, datetime

# Default as-of date and run time, fixed so that queries over the same data are reproducible.
AS_OF = date(2024, 8, 15)
RUN_TIME = datetime(2024, 8, 15, 23, 0)
