"""Measuring declared functional dependencies on the rows of a table.

For ``X -> Y`` the *redundancy aggregate* counts, with nulls equal to each
other and strings compared exactly:

* ``n_groups``: distinct X values;
* ``redundant_rows``: rows minus distinct ``X ∪ Y`` rows (copies of a fact);
* ``violating_groups``: X values with more than one distinct Y;
* ``violating_rows``: rows inside those groups;
* ``g3``: the smallest share of rows to delete for the dependency to hold.

All dependencies are measured in one pass (see ``column_sets``), keyed by
fingerprints of their values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normsmith.fds import FD, ordered
from normsmith.functions.names import quote
from normsmith.operators.column_sets import SET_ID, beside_copies, expand, set_fingerprint, set_label

MEASURE_SCHEMA = (
    "fd_no int, determinant string, dependents string, n_groups bigint, "
    "redundant_rows bigint, violating_groups bigint, violating_rows bigint, "
    "n_rows bigint, g3 double"
)


def _fd_sets(df: DataFrame, fds) -> tuple[list[FD], list[list[str]], list[list[str]]]:
    fds = [fd.nontrivial() for fd in fds]
    lhs_sets = [ordered(fd.lhs, df.columns) for fd in fds]
    full_sets = [ordered(set(fd.lhs) | set(fd.rhs), df.columns) for fd in fds]
    return fds, lhs_sets, full_sets


def fact_rows(df: DataFrame, fds, values=()) -> DataFrame:
    """One row per row and dependency: ``set_id`` (0-based), fingerprints ``x1, x2`` of the X
    values and ``y1, y2`` of the Y values, and the ``values`` columns unchanged.

    Facts are known by 128-bit fingerprints (``set_fingerprint``) rather
    than the values themselves, so a row costs the same to shuffle whatever
    its text columns hold; two different facts share a fingerprint with odds
    near 2^-128.
    """
    fds, lhs_sets, _ = _fd_sets(df, fds)
    rhs_sets = [ordered(fd.rhs, df.columns) for fd in fds]

    def row_for_set(i: int):
        x1, x2 = set_fingerprint(df, lhs_sets[i])
        y1, y2 = set_fingerprint(df, rhs_sets[i], salt=1)
        return F.struct(F.lit(i).alias(SET_ID), x1.alias("x1"), x2.alias("x2"),
                        y1.alias("y1"), y2.alias("y2"))

    return expand(df, len(fds), row_for_set, values)


def fact_counts(df: DataFrame, fds) -> DataFrame:
    """``fact_rows`` counted: rows ``c`` per distinct fact. Also usable on a stream,
    where its state is one count per fact."""
    return fact_rows(df, fds).groupBy(SET_ID, "x1", "x2", "y1", "y2").agg(F.count(F.lit(1)).alias("c"))


def determinant_groups(df: DataFrame, fds, facts: DataFrame | None = None) -> DataFrame:
    """Per dependency and X value: ``n_y`` distinct Y values, ``rows`` and
    ``top`` (rows of the most common Y).  Columns: ``set_id`` (0-based
    dependency index), the X fingerprint ``x1, x2`` and the counts.
    ``facts`` may pass precomputed ``fact_counts`` (for instance kept by a
    stream)."""
    facts = fact_counts(df, fds) if facts is None else facts
    return (facts.groupBy(SET_ID, "x1", "x2")
            .agg(F.count(F.lit(1)).alias("n_y"), F.sum("c").alias("rows"),
                 F.max("c").alias("top")))


def _groups_in_place(df: DataFrame, fds, together: str) -> DataFrame:
    """The counts of ``determinant_groups`` for rows that lie together by column
    ``together``: dependencies with it on the left are grouped where the rows are."""
    away = [i for i, fd in enumerate(fds) if together not in fd.lhs]
    parts = []
    if away:
        number = F.get(F.array(*map(F.lit, away)), F.col(SET_ID)).alias(SET_ID)
        parts.append(determinant_groups(df, [fds[i] for i in away]).select(number, "n_y", "rows", "top"))
    for i, fd in enumerate(fds):
        if i not in away:
            facts = df.groupBy(*map(quote, [*fd.lhs, *fd.rhs])).agg(F.count(F.lit(1)).alias("__c"))
            parts.append(facts.groupBy(*map(quote, fd.lhs)).agg(
                F.count(F.lit(1)).alias("n_y"), F.sum("__c").alias("rows"), F.max("__c").alias("top"))
                .select(F.lit(i).alias(SET_ID), "n_y", "rows", "top"))
    return reduce(DataFrame.unionByName, parts)


def fd_measures(df: DataFrame, fds, together: str | None = None) -> DataFrame:
    """One row per dependency (``fd_no`` from 1, declared order) with the
    redundancy aggregate, ``n_rows`` and ``g3``; an empty table gives zeros.
    ``together`` names the column by which the rows are stored together, if any."""
    spark = df.sparkSession
    if not fds:
        return spark.createDataFrame([], MEASURE_SCHEMA)
    fds, lhs_sets, _ = _fd_sets(df, fds)
    groups = _groups_in_place(df, fds, together) if together else determinant_groups(df, fds)
    per_fd = (groups.groupBy(SET_ID).agg(
        F.count(F.lit(1)).alias("n_groups"),
        F.sum("n_y").alias("n_facts"),
        F.sum("rows").alias("n_rows"),
        F.count_if(F.col("n_y") > 1).alias("violating_groups"),
        F.sum(F.when(F.col("n_y") > 1, F.col("rows")).otherwise(0)).alias("violating_rows"),
        F.sum("top").alias("kept"),
    ))
    labels = spark.createDataFrame(
        [(i, i + 1, set_label(lhs_sets[i]), set_label(ordered(fd.rhs, df.columns)))
         for i, fd in enumerate(fds)],
        f"{SET_ID} int, fd_no int, determinant string, dependents string")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return (labels.join(per_fd, SET_ID, "left").select(
        "fd_no", "determinant", "dependents", z("n_groups").alias("n_groups"),
        (z("n_rows") - z("n_facts")).alias("redundant_rows"),
        z("violating_groups").alias("violating_groups"),
        z("violating_rows").alias("violating_rows"),
        z("n_rows").alias("n_rows"),
        F.when(z("n_rows") == 0, F.lit(0.0))
         .otherwise(1.0 - z("kept") / z("n_rows")).alias("g3"),
    ).orderBy("fd_no"))


def validate_fds(df: DataFrame, fds, together: str | None = None) -> DataFrame:
    """``fd_no, determinant, dependents, n_groups, redundant_rows,
    violating_groups, violating_rows``; a dependency holds when its
    ``violating_groups`` is 0."""
    return fd_measures(df, fds, together).drop("n_rows", "g3")


def g3_errors(df: DataFrame, fds) -> DataFrame:
    """``fd_no, n_rows, g3`` per dependency."""
    return fd_measures(df, fds).select("fd_no", "n_rows", "g3")


def fd_violations(df: DataFrame, lhs, rhs) -> DataFrame:
    """Determinant values of ``lhs -> rhs`` with more than one distinct
    ``rhs`` tuple: the ``lhs`` columns, ``n_variants`` and ``n_rows``
    (repeats included).  Two aggregations, both partially combined before
    their shuffle, so a dominant determinant value is not a hot task."""
    lhs = [lhs] if isinstance(lhs, str) else list(lhs)
    rhs = [rhs] if isinstance(rhs, str) else [c for c in rhs if c not in lhs]
    facts = df.groupBy(*map(quote, lhs + rhs)).agg(F.count(F.lit(1)).alias("c"))
    return (facts.groupBy(*map(quote, lhs))
            .agg(F.count(F.lit(1)).alias("n_variants"), F.sum("c").alias("n_rows"))
            .filter(F.col("n_variants") > 1))


def key_violations(df: DataFrame, key) -> DataFrame:
    """Key values held by more than one row: key columns, ``n_rows`` and
    ``n_distinct_rows`` (distinct over all columns, nulls equal)."""
    key = list(key)
    copies = beside_copies(df).groupBy(*map(quote, df.columns)).agg(F.count(F.lit(1)).alias("c"))
    return (copies.groupBy(*map(quote, key))
            .agg(F.sum("c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"))
            .filter(F.col("n_rows") > 1))


def broken_groups(df: DataFrame, fds) -> DataFrame:
    """The ``determinant_groups`` with more than one distinct Y."""
    return determinant_groups(df, fds).filter(F.col("n_y") > 1)


def tag_violations(df: DataFrame, fds, col: str = "violated", broken: DataFrame | None = None) -> DataFrame:
    """Every row with ``violated``: the ascending ``fd_no`` of each dependency
    whose X group holding the row has more than one distinct Y (all rows of
    such a group alike; no winner is picked).

    The violating X groups are matched back by X fingerprint, one left join
    per dependency.  Pass them as ``broken``, stored, on large tables: otherwise
    each join computes them again.  They are usually
    few, so adaptive execution broadcasts them; when not, skew-join splitting
    keeps a dominant X value from landing in one task.
    """
    fds, lhs_sets, _ = _fd_sets(df, fds)
    groups = broken_groups(df, fds) if broken is None else broken
    out = df
    for i, lhs in enumerate(lhs_sets):
        x1, x2 = set_fingerprint(df, lhs)
        out = out.withColumn(f"__x1_{i}", x1).withColumn(f"__x2_{i}", x2)
    flags = []
    for i in range(len(lhs_sets)):
        flag = f"__violates_{i}"
        bad = (groups.filter(F.col(SET_ID) == i)
               .select(F.col("x1").alias(f"__x1_{i}"), F.col("x2").alias(f"__x2_{i}"))
               .withColumn(flag, F.lit(True)))
        out = out.join(bad, [f"__x1_{i}", f"__x2_{i}"], "left")
        flags.append(F.when(F.col(flag), F.lit(i + 1)))
    violated = (F.filter(F.array(*flags), lambda x: x.isNotNull())
                if flags else F.array().cast("array<int>"))
    return out.select(*map(quote, df.columns), violated.cast("array<int>").alias(col))
