"""End-to-end jobs.  Each takes ``(spark, data_dir, **params)`` and returns a DataFrame.

Beside most jobs sits a DuckDB SQL text (``*_SQL``) that states the same
result over the raw exports registered as views under their table names;
the test suite runs both and compares them.
"""
