"""Texts that differ only in case or spaces are one value, and get one spelling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normsmith.functions.names import quote
from normsmith.session import new_checkpoint_location


def unify_spellings(df: DataFrame, columns) -> tuple[DataFrame, DataFrame]:
    """``df`` with one spelling for each value of the text ``columns``, and what was replaced.

    Outer spaces are removed and runs of spaces become one. Values of a column that are
    then equal in lower case take the spelling that most rows have; ties go to the smallest
    by code point. Nulls stay. The second frame has ``column_name``, each replaced
    ``spelling``, its ``replacement`` and ``n_rows``. Rows are counted before spellings meet,
    so one value may hold any share of the table.
    """
    spark = df.sparkSession
    location = new_checkpoint_location(spark, "spellings")
    counts = reduce(DataFrame.unionByName, [
        df.where(F.col(quote(c)).isNotNull()).groupBy(F.col(quote(c)).alias("spelling"))
        .agg(F.count(F.lit(1)).alias("n_rows")).withColumn("column_name", F.lit(c)) for c in columns])
    clean = F.regexp_replace(F.trim("spelling"), " {2,}", " ")
    counts = counts.withColumn("clean", clean).withColumn("value", F.lower("clean"))
    best = (counts.groupBy("column_name", "value", "clean").agg(F.sum("n_rows").alias("n"))
            .groupBy("column_name", "value").agg(F.min(F.struct(-F.col("n"), "clean")).alias("best"))
            .select("column_name", "value", F.col("best.clean").alias("replacement")))
    (counts.join(best, ["column_name", "value"]).where("spelling <> replacement")
     .select("column_name", "spelling", "replacement", "n_rows").write.parquet(location))
    replaced = spark.read.parquet(location)
    out = df
    for i, c in enumerate(columns):
        new = replaced.where(F.col("column_name") == c).select(
            F.col("spelling").alias(f"__old_{i}"), F.col("replacement").alias(f"__new_{i}"))
        out = out.join(new, F.col(quote(c)) == F.col(f"__old_{i}"), "left").withColumn(
            c, F.coalesce(f"__new_{i}", quote(c)))
    return out.select(*map(quote, df.columns)), replaced
