"""First normal form: find and split multi-valued text cells."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normsmith.functions.names import quote
from normsmith.functions.tokens import split_tokens


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]


def _has_sep(col: str, sep: str):
    return F.coalesce(F.col(quote(col)).contains(sep), F.lit(False))


def multivalued_rows(df: DataFrame, columns=None, sep: str = ",") -> DataFrame:
    """Rows where any of ``columns`` (default: every string column) holds
    ``sep``.  Null cells never match; repeated rows stay repeated."""
    columns = list(columns) if columns is not None else string_columns(df)
    if not columns:
        return df.limit(0)
    cond = reduce(lambda a, b: a | b, [_has_sep(c, sep) for c in columns])
    return df.filter(cond)


def check_1nf(df: DataFrame, columns=None, sep: str = ",") -> DataFrame:
    """One row per string column: ``column_name, violating_rows, example``.

    A single aggregation counts every offending cell (no early exit) and keeps
    the smallest offending value by code point order as the example.
    """
    columns = list(columns) if columns is not None else string_columns(df)
    aggs = []
    for i, c in enumerate(columns):
        hit = _has_sep(c, sep)
        aggs.append(F.count_if(hit).alias(f"n{i}"))
        aggs.append(F.min(F.when(hit, F.col(quote(c)))).alias(f"e{i}"))
    if not aggs:
        return df.sparkSession.createDataFrame(
            [], "column_name string, violating_rows bigint, example string")
    summary = df.agg(*aggs)
    parts = ", ".join(f"'{c}', n{i}, e{i}" for i, c in enumerate(columns))
    return summary.selectExpr(
        f"stack({len(columns)}, {parts}) as (column_name, violating_rows, example)")


def multivalued_columns(df: DataFrame, columns=None, sep: str = ",") -> list[str]:
    """The string columns holding ``sep`` in at least one row (one small
    aggregation job; only one flag per column reaches the driver)."""
    columns = list(columns) if columns is not None else string_columns(df)
    if not columns:
        return []
    flags = df.agg(*[F.max(_has_sep(c, sep)).alias(f"f{i}") for i, c in enumerate(columns)]).first()
    return [c for i, c in enumerate(columns) if flags[f"f{i}"]]


def normalize_1nf(df: DataFrame, columns=None, sep: str = ",", trim: bool = True) -> DataFrame:
    """Split each of ``columns`` at every ``sep`` into one row per token.

    ``columns=None`` splits every string column that holds ``sep`` somewhere.
    Several split columns give the product of their tokens per row (m and n
    tokens make m*n rows).  Empty and repeated tokens stay, a null cell stays
    one null row, other columns are copied and column order is kept.  The
    split is a ``Generate`` inside the scan's stage: no shuffle.
    """
    if columns is None:
        columns = multivalued_columns(df, sep=sep)
    out = df
    for c in columns:
        out = out.withColumn(c, F.explode_outer(split_tokens(c, sep, trim)))
    return out.select(*map(quote, df.columns))
