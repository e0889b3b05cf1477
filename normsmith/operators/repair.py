"""Settling contradicting facts, so that a determinant becomes a key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normsmith.fds import FD
from normsmith.session import new_checkpoint_location


def majority_facts(df: DataFrame, fd: FD) -> tuple[DataFrame, DataFrame]:
    """The facts to keep and to give up so that ``fd`` holds.

    Kept: one row for each determinant value without nulls, with the dependent
    values that most rows of it hold together (ties: the smallest, nulls first),
    ``n_kept`` rows that agree and ``n_given_up`` that don't.  Given up: every
    other fact, those with a null in the determinant included, with ``n_rows``.
    Nulls are equal to each other.  Rows are counted before any of them meet
    in one task, so a determinant value may hold any share of the table.
    """
    fd = fd.nontrivial()
    lhs, rhs = list(fd.lhs), list(fd.rhs)
    spark = df.sparkSession
    path = new_checkpoint_location(spark, "facts")
    counted = df.groupBy(*lhs, *rhs).agg(F.count(F.lit(1)).alias("n_rows"))
    counted.write.parquet(path)
    facts = spark.read.schema(counted.schema).parquet(path)

    known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in lhs])
    best = F.min(F.struct((-F.col("n_rows")).alias("order"), *rhs)).alias("best")
    kept = (facts.where(known).groupBy(*lhs).agg(best, F.sum("n_rows").alias("total"))
            .select(*lhs, *[F.col(f"best.{c}").alias(c) for c in rhs], (-F.col("best.order")).alias("n_kept"),
                    (F.col("total") + F.col("best.order")).alias("n_given_up")))
    same = reduce(lambda a, b: a & b, [facts[c] == kept[c] for c in lhs]
                  + [facts[c].eqNullSafe(kept[c]) for c in rhs])
    return kept, facts.join(kept, same, "left_anti")
