"""Ready-made jobs. Each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the Parquet tables ``log_messages``, ``state_store``,
``kv_writes``, ``contacts`` and ``client_reviews`` as ``<name>.parquet``.
Modules also carry DuckDB SQL stating what some jobs return; the tests run
both and compare.
"""
