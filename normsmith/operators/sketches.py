"""Estimates from mergeable sketches: every one is a single global
aggregation whose per-partition partial states (HyperLogLog registers,
quantile summaries) are small and merge in one step, so no row is grouped
or shuffled by key.

Distinct counts use the DataSketches HLL aggregate, whose state is one
compact binary buffer; Spark's ``approx_count_distinct`` keeps every register
as a separate aggregation field, which is an order of magnitude slower at
1% error.  Values are fed as 64-bit hashes, which lets any column type (and
combinations of columns) be counted; hash collisions are far rarer than the
sketch error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normsmith.fds import ordered
from normsmith.operators.column_sets import set_label

# log2 of the HLL register count: 2^16 registers give about 0.4% relative
# standard error for one global sketch; grouped sketches use 2^14 (0.8%).
HLL_LG_K = 16
GROUPED_HLL_LG_K = 14


def value_hash(*cols) -> "F.Column":
    """A 64-bit hash of the columns' values that tells nulls apart: null
    flags are hashed too, so (null, 'x') and ('x', null) differ."""
    flags = [F.col(c).isNull() for c in cols]
    return F.xxhash64(*[F.col(c) for c in cols], *flags)


def distinct_estimate(*cols, lg_k: int = HLL_LG_K, skip_nulls: bool = True):
    """Estimated distinct values (combinations) of ``cols``.  With
    ``skip_nulls`` a single column's nulls are not counted."""
    hashed = value_hash(*cols)
    if skip_nulls and len(cols) == 1:
        hashed = F.when(F.col(cols[0]).isNotNull(), hashed)
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, lg_k))


def approx_column_cardinality(df: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """``column_name, approx_distinct``: estimated distinct non-null values
    per column, in table order."""
    cols = df.columns
    summary = df.agg(*[distinct_estimate(c, lg_k=lg_k).alias(f"d{i}") for i, c in enumerate(cols)])
    parts = ", ".join(f"{i}, '{c}', d{i}" for i, c in enumerate(cols))
    return (summary.selectExpr(f"stack({len(cols)}, {parts}) as (pos, column_name, d)")
            .orderBy("pos").select("column_name", F.col("d").cast("double").alias("approx_distinct")))


def value_quantiles(values: DataFrame, col: str, probabilities, accuracy: int = 10000) -> DataFrame:
    """``p, value`` for each probability; the rank error is at most
    ``1/accuracy`` of the count (Greenwald-Khanna summaries)."""
    probs = [float(p) for p in probabilities]
    q = values.agg(F.percentile_approx(F.col(col).cast("double"), probs, accuracy).alias("q"))
    arr = F.array(*[F.lit(p) for p in probs])
    return q.select(F.posexplode(F.arrays_zip(arr.alias("p"), F.col("q").alias("value"))).alias("i", "z")) \
            .select(F.col("z.p").alias("p"), F.col("z.value").cast("double").alias("value"))


def approx_distinct_by(df: DataFrame, group: str, col: str, lg_k: int = GROUPED_HLL_LG_K,
                       alias: str = "approx_distinct") -> DataFrame:
    """Estimated distinct ``col`` per ``group`` value; each task keeps one
    sketch per group (small while the group is small) and merges them after
    the shuffle, so a dominant group costs no more than others."""
    return df.groupBy(group).agg(distinct_estimate(col, lg_k=lg_k).cast("double").alias(alias))


def approx_uniqueness(df: DataFrame, column_sets, lg_k: int = HLL_LG_K) -> DataFrame:
    """``columns, approx_ratio``: estimated distinct combinations (a null is
    a value) per row, for each column set."""
    sets = [ordered(s, df.columns) for s in column_sets]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [distinct_estimate(*s, lg_k=lg_k, skip_nulls=False).alias(f"d{i}") for i, s in enumerate(sets)]
    summary = df.agg(*aggs)
    parts = ", ".join(f"'{set_label(s)}', d{i}" for i, s in enumerate(sets))
    return summary.selectExpr(f"stack({len(sets)}, {parts}) as (columns, d)", "n").select(
        "columns", F.when(F.col("n") == 0, F.lit(0.0)).otherwise(F.col("d") / F.col("n")).alias("approx_ratio"))


def fd_sketch_check(df: DataFrame, fds, tolerance: float = 0.02, lg_k: int = HLL_LG_K) -> DataFrame:
    """Assess each ``X -> Y`` from two HyperLogLog sketches: distinct X and
    distinct ``X ∪ Y``.  When the dependency holds they are equal; each extra
    Y variant adds one.  ``excess`` is their relative difference and
    ``nearly_holds`` says it is within ``tolerance`` (which must exceed the
    sketch error).  One pass, no grouping by key."""
    fds = [fd.nontrivial() for fd in fds]
    aggs = []
    for i, fd in enumerate(fds):
        x = ordered(fd.lhs, df.columns)
        xy = ordered(set(fd.lhs) | set(fd.rhs), df.columns)
        aggs.append(distinct_estimate(*x, lg_k=lg_k, skip_nulls=False).alias(f"x{i}"))
        aggs.append(distinct_estimate(*xy, lg_k=lg_k, skip_nulls=False).alias(f"xy{i}"))
    summary = df.agg(*aggs)
    parts = ", ".join(
        f"{i + 1}, '{set_label(ordered(fd.lhs, df.columns))}', '{set_label(ordered(fd.rhs, df.columns))}', x{i}, xy{i}"
        for i, fd in enumerate(fds))
    out = summary.selectExpr(
        f"stack({len(fds)}, {parts}) as (fd_no, determinant, dependents, approx_groups, approx_facts)")
    excess = F.when(F.col("approx_groups") == 0, F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), F.col("approx_facts") / F.col("approx_groups") - 1.0))
    return out.select(F.col("fd_no").cast("int"), "determinant", "dependents",
                      F.col("approx_groups").cast("bigint"), F.col("approx_facts").cast("bigint"),
                      excess.alias("excess"), (excess <= tolerance).alias("nearly_holds"))
