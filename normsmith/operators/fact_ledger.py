"""Watching dependencies while rows arrive, at a cost that grows with what arrives.

Of all earlier rows only the distinct facts are kept: for a dependency X -> Y, which Y
values each X value had. They are stored in parts by X, so a batch reads only the parts that
its own X values fall in, and no earlier row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normsmith.operators.column_sets import SET_ID
from normsmith.operators.dependencies import fact_rows
from normsmith.operators.mutate import add_rows
from normsmith.operators.parts import affected_rows, replace_parts, store_in_parts
from normsmith.operators.store import qualified, store_tables

GROUP = [SET_ID, "x1", "x2"]
FACT = [*GROUP, "y1", "y2"]
REPORT = ("batch long, fd_no int, n_rows long, new_facts long, violating_groups long, newly_broken long")


def start_ledger(df: DataFrame, fds, database: str) -> None:
    """Store the facts of the rows that are there before any batch, replacing an earlier ledger."""
    spark = df.sparkSession
    facts = fact_rows(df, fds).distinct().withColumn("batch", F.lit(None).cast("long"))
    store_in_parts(facts, f"{database}.facts", GROUP)
    stored = spark.table(qualified(database, "facts"))
    broken = stored.groupBy(*GROUP).count().where("count > 1").groupBy(SET_ID).agg(F.count(F.lit(1)).alias("n"))
    first = spark.range(len(fds)).select(F.col("id").cast("int").alias(SET_ID)).join(broken, SET_ID, "left").select(
        F.lit(None).cast("long").alias("batch"), (F.col(SET_ID) + 1).alias("fd_no"), F.lit(0).cast("long").alias("n_rows"),
        F.lit(0).cast("long").alias("new_facts"), F.coalesce("n", F.lit(0)).cast("long").alias("violating_groups"),
        F.lit(0).cast("long").alias("newly_broken"))
    store_tables({"batch_report": first}, database)


def add_batches(spark: SparkSession, df: DataFrame, numbers: DataFrame, fds, database: str) -> None:
    """Add batches to the ledger in ascending order and report each one's effect.

    ``df`` has the new rows with the number of their ``batch``; ``numbers`` has all
    ``batch`` numbers, also of batches without rows. Batches that were reported before change
    nothing. Several new ones are added in one pass: a fact belongs to the first
    batch that has it, and a group breaks with the batch that brings its second fact.

    Table ``batch_report`` gets a row for each batch and dependency: ``n_rows``; ``new_facts``
    that no earlier row had; ``violating_groups``, all X values with several Y values up to
    the batch; ``newly_broken``, those that had not before it. A new batch must have a higher
    number than those reported. A job that stops halfway is put right by running it again.
    """
    report = spark.table(qualified(database, "batch_report"))
    done = report.select("batch").where("batch IS NOT NULL").distinct()
    open_ = numbers.select("batch").distinct().join(done, "batch", "left_anti")
    rows = fact_rows(df.join(open_, "batch", "left_semi"), fds, values=("batch",))
    store_tables({"new_facts": rows.groupBy("batch", *FACT).agg(F.count(F.lit(1)).alias("n"))}, database)
    counted = spark.table(qualified(database, "new_facts"))
    brought = counted.groupBy(*FACT).agg(F.min("batch").alias("batch"))
    stored, parts = affected_rows(spark, f"{database}.facts", brought)
    # Facts of unreported batches are there if an earlier run stopped before its report.
    known = stored.join(open_, "batch", "left_anti")
    fresh = brought.join(known, FACT, "left_anti")
    store_tables({"fresh_facts": fresh.select(*stored.columns)}, database)
    fresh = spark.table(qualified(database, "fresh_facts"))

    # A group's second fact, stored ones first, breaks it; of one batch's facts any may be second.
    before = known.join(fresh.select(*GROUP).distinct(), GROUP, "left_semi").groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_known"))
    firsts = F.slice(F.sort_array(F.collect_list("least")), 1, 2)
    broken = (fresh.groupBy(*GROUP, "batch").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("least", F.explode(F.array_repeat("batch", F.least("n", F.lit(2)).cast("int"))))
              .groupBy(*GROUP).agg(firsts.alias("firsts")).join(before, GROUP, "left")
              .select(SET_ID, F.when(F.col("n_known") == 1, F.get("firsts", F.lit(0)))
                      .when(F.col("n_known").isNull(), F.get("firsts", F.lit(1))).alias("batch"))
              .where("batch IS NOT NULL").groupBy(SET_ID, "batch").agg(F.count(F.lit(1)).alias("newly_broken")))
    per_batch = lambda frame, column, value: frame.groupBy(SET_ID, "batch").agg(value.cast("long").alias(column))
    last = {r["fd_no"]: r["n"] for r in report.groupBy("fd_no").agg(
        F.max_by("violating_groups", F.coalesce("batch", F.lit(-2 ** 63))).alias("n")).collect()}
    earlier = F.element_at(F.create_map(*[F.lit(x) for item in last.items() for x in item]), F.col("fd_no"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    frame = (open_.join(spark.range(len(fds)).select(F.col("id").cast("int").alias(SET_ID)), how="cross")
             .join(per_batch(counted, "n_rows", F.sum("n")), [SET_ID, "batch"], "left")
             .join(per_batch(fresh, "new_facts", F.count(F.lit(1))), [SET_ID, "batch"], "left")
             .join(broken, [SET_ID, "batch"], "left")
             .select("batch", (F.col(SET_ID) + 1).alias("fd_no"), zero("n_rows"), zero("new_facts"), zero("newly_broken")))
    so_far = F.expr("sum(newly_broken) OVER (PARTITION BY fd_no ORDER BY batch)")  # one row for each batch
    frame = frame.withColumn("violating_groups", earlier + so_far)
    store_tables({"new_report": frame.select(*report.columns)}, database)

    replace_parts(spark, f"{database}.facts", parts, known.unionByName(fresh))
    add_rows(spark, f"{database}.batch_report", spark.table(qualified(database, "new_report")))
    for table in ("new_facts", "fresh_facts", "new_report"):
        spark.sql(f"DROP TABLE {qualified(database, table)}")
