"""Reading flat tables: Parquet tables, CSV files and raw CSV text lines."""
