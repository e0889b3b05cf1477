"""Parquet tables under one base folder, one ``<name>.parquet`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column order of the flat retail table; fragments keep this order.
INVOICE_COLUMNS = [
    "invoice_no", "stock_code", "description", "quantity",
    "invoice_date", "unit_price", "customer_id", "country",
]
INVOICE_SCHEMA = (
    "invoice_no bigint, stock_code string, description string, quantity bigint, "
    "invoice_date string, unit_price double, customer_id bigint, country string"
)
# Column order of the flat student enrollment table.
ENROLLMENT_COLUMNS = ["student_id", "student_name", "course", "instructor", "instructor_phone"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))


def invoice_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "invoice_lines")


def enrollments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "enrollments")


def line_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "line_changes")


def csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "csv_lines")


def fd_specs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fd_specs")
