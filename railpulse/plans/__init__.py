"""Ready-to-run queries. Each binds a report or job to a data directory and `Settings`.

All queries take `(spark, data_dir, settings)` and return a DataFrame. For history queries,
`data_dir` is a warehouse root or contains `trip_updates.parquet` and `service_alerts.parquet`. For
raw snapshot queries, it is a raw data directory or contains that directory's archive tables.
"""
