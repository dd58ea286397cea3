"""Predefined queries over a folder of the service's tables, each taking ``(spark, folder)``.

Queries that run a job allocate a new path for it in the shared folder and return the output it
wrote there. Where a result can be expressed in SQL, an equivalent DuckDB query is defined next to
it as a reference implementation for the tests.
"""
