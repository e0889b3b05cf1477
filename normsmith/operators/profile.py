"""Describing a flat table: shape, types, nulls, distinct values, previews
and exact repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normsmith.operators.column_sets import beside_copies


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``position, column_name, data_type, n_rows,
    n_columns, n_nulls, n_distinct``.

    All counts come from one aggregation over the table; the per-column
    distinct counts share one expansion of the rows, as Spark plans several
    exact distinct aggregates together.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"z{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"d{i}"))
    summary = df.agg(*aggs)
    types = dict(df.dtypes)
    parts = ", ".join(
        f"{i + 1}, '{c}', '{types[c]}', z{i}, d{i}" for i, c in enumerate(cols))
    return summary.selectExpr(
        f"stack({len(cols)}, {parts}) as (position, column_name, data_type, n_nulls, n_distinct)",
        "n_rows",
    ).select(
        F.col("position").cast("int"), "column_name", "data_type", "n_rows",
        F.lit(len(cols)).cast("int").alias("n_columns"), "n_nulls", "n_distinct",
    )


def preview(df: DataFrame, n: int = 5, order_by=None) -> DataFrame:
    """The first ``n`` rows in a repeatable order: ``order_by`` (default every
    column), ascending with nulls first.  Planned as a per-partition top-n and
    one small merge, not a full sort."""
    order_by = list(order_by) if order_by is not None else df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def dedupe_exact_rows(df: DataFrame, count_col: str = "n_copies") -> DataFrame:
    """One row per distinct row (nulls equal), with its number of copies."""
    return beside_copies(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))
