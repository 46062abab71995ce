"""Ready-to-run queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the source tables as ``<table>.parquet``. Queries that write data use a temporary
warehouse and read their result back from it. Each ``*_sql`` module holds the equivalent DuckDB SQL
for its sibling module, which the tests use as a reference implementation.
"""
