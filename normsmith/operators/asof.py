"""Joining each row with the last earlier row of another table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from normsmith.operators.store import quote


def last_known(events: DataFrame, key: str, time: str, value: str, tie=()) -> DataFrame:
    """For every ``key`` and ``day``, the ``moments`` of that day at which a value was known, in order.

    Of several rows at one moment, the one with the largest ``tie`` columns and then the
    largest value counts. Rows without value or time are left out. A list has at most one
    entry for each moment of a day, however many rows a key has. Rows move once; one task
    sorts those of a key and day.
    """
    at = F.col(quote(time))
    # A task sorts its rows for two groupings, so it gets half of a shuffle partition.
    parts = 2 * int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    moment = (events.select(F.col(quote(key)).alias("key"), F.to_date(at).alias("day"), at.alias("time"), F.struct(
                  *[F.col(quote(c)).alias(f"tie_{i}") for i, c in enumerate(tie)],
                  F.col(quote(value)).alias("value")).alias("best"))
              .where("best.value IS NOT NULL AND time IS NOT NULL").repartition(parts, "key", "day")
              .groupBy("key", "day", "time").agg(F.max("best").alias("best"))
              .select("key", "day", F.struct("time", "best.value").alias("known")))
    return moment.groupBy("key", "day").agg(F.sort_array(F.collect_list("known")).alias("moments"))


def join_last_known(rows: DataFrame, events: DataFrame, key: str, time: str, value: str, tie=()) -> DataFrame:
    """``rows`` with ``known``, a struct of ``time`` and ``value``: the last row of
    ``events`` with the same ``key`` at or before the row's own ``time``, or null.

    Both tables name their columns alike. Time is cut into days, so the range condition becomes
    an equality of key and day, which Spark can split where one key holds many rows. Only
    days are ever put in order for a key, never its rows. A day that no row asks for only
    passes its last moment on to later days. See ``last_known`` for ties.
    """
    at, day = F.col(quote(time)), F.to_date(F.col(quote(time)))
    asked = (rows.select(F.col(quote(key)).alias("key"), day.alias("day")).dropna().distinct()
             .withColumn("asked", F.lit(True)))
    earlier = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (last_known(events, key, time, value, tie).where("key IS NOT NULL")
            .join(asked, ["key", "day"], "full_outer")
            .withColumn("moments", F.when(F.col("asked"), F.col("moments")).otherwise(F.slice("moments", -1, 1)))
            .withColumn("before", F.last(F.element_at("moments", -1), ignorenulls=True).over(earlier))
            .where("asked").select(F.col("key").alias("__key"), F.col("day").alias("__day"), "moments", "before"))
    today = F.filter("moments", lambda m: m["time"] <= at)
    return (rows.join(days, (F.col(quote(key)) == F.col("__key")) & (day == F.col("__day")), "left")
            .select(*[rows[quote(c)] for c in rows.columns],
                    F.when(F.size(today) > 0, F.element_at(today, -1)).otherwise(F.col("before")).alias("known")))
