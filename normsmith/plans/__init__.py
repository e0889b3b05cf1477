"""Jobs over the retail and enrollment tables, each a function of
``(spark, base_dir)`` that reads ``<base_dir>/<table>.parquet`` and returns a
DataFrame (after writing any tables the job keeps)."""
