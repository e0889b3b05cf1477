"""Approximate profiling of the invoice lines from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normsmith.fds import ordered
from normsmith.operators import sketches
from normsmith.plans.common import RETAIL_SPEC, spec, split_table
from normsmith.sources import tables as src

LINE_VALUE_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_column_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_column_cardinality(src.invoice_lines(spark, base_dir))


def approx_heavy_customers(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all lines (null customers count
    in the total only), with their line counts.

    Per-customer counts are combined map-side before the shuffle, so even a
    customer holding a third of all rows sends one partial count per task;
    the cut is made at 3/4 of ``share`` so every customer at ``share`` or
    above is kept and none below half of it."""
    lines = src.invoice_lines(spark, base_dir)
    total = lines.agg(F.count(F.lit(1))).scalar()
    counts = (lines.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("rows")))
    return (counts.filter(F.col("rows") >= total * (0.75 * share))
            .select("customer_id", F.col("rows").cast("double").alias("approx_rows")))


def approx_line_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = src.invoice_lines(spark, base_dir)
    values = lines.filter(F.col("unit_price").isNotNull()).select(
        (F.col("quantity") * F.col("unit_price")).alias("v"))
    return sketches.value_quantiles(values, "v", LINE_VALUE_PROBABILITIES)


def approx_distinct_invoices_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    split = split_table(spark, base_dir, "invoice_lines")
    return sketches.approx_distinct_by(split, "country", "invoice_no", alias="approx_invoices")


def _left_sides(spark: SparkSession, base_dir: str, columns) -> list[list[str]]:
    _, fd_spec = spec(spark, base_dir, RETAIL_SPEC)
    sets = []
    for fd in fd_spec.fds:
        s = ordered(fd.lhs, columns)
        if s not in sets:
            sets.append(s)
    return sets


def approx_key_uniqueness(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = src.invoice_lines(spark, base_dir)
    return sketches.approx_uniqueness(lines, _left_sides(spark, base_dir, lines.columns))


def approx_fd_check_sketch(spark: SparkSession, base_dir: str) -> DataFrame:
    _, fd_spec = spec(spark, base_dir, RETAIL_SPEC)
    return sketches.fd_sketch_check(split_table(spark, base_dir, "invoice_lines"), fd_spec.fds)
