"""Ready-to-run jobs.  Each job takes ``(spark, data_dir)``, reads the raw feeds
stored as ``<data_dir>/<table>.parquet`` and returns its result DataFrame."""
