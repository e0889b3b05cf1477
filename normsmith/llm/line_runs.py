"""Removing lines that an earlier document already holds.

Line keys live as 128-bit hashes in sorted runs, arranged in levels. Documents
arrive in batches by rising ``doc_id``. A batch is matched against the runs by a
merge join, marks its repeated lines, and adds the hashes that were new as a run
of its own on level 0. When a level is full, its runs are merged into one run on
the next level, so the number of runs stays logarithmic in the number of batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from normsmith.llm.common import unused_name
from normsmith.session import new_checkpoint_location

SPACES = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """A line without the ASCII white space at its ends, with A-Z lowered."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.btrim(line, F.lit(SPACES)), upper, upper.lower())


class LineRuns:
    """Levelled sorted runs of the line hashes seen so far, kept as files."""

    def __init__(self, spark: SparkSession, location: str, fanout: int = 4):
        self.spark, self.location, self.fanout = spark, location, fanout
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, hashes: DataFrame) -> str:
        path = f"{self.location}/run-{self.written:05d}"
        self.written += 1
        hashes.sortWithinPartitions("h1", "h2").write.parquet(path)
        return path

    def hashes(self) -> DataFrame | None:
        """Every hash seen; no hash is in two runs."""
        paths = [path for level in self.levels for path in level]
        return self.spark.read.schema("h1 long, h2 long").parquet(*paths) if paths else None

    def add(self, hashes: DataFrame) -> None:
        """Add a run of new hashes and compact every level that is full."""
        self.levels[0].append(self._write(hashes))
        for k, level in enumerate(self.levels):
            if len(level) < self.fanout:
                break
            merged = self.spark.read.schema("h1 long, h2 long").parquet(*level)
            if k + 1 == len(self.levels):
                self.levels.append([])
            self.levels[k + 1].append(self._write(merged.repartition("h1")))
            self.levels[k] = []


def _batches(docs: DataFrame, batches: int) -> list[Column]:
    """Conditions that part the documents into ranges of ``doc_id``, in order.
    Documents without an id come last."""
    shares = [k / batches for k in range(1, batches)]
    cuts = docs.agg(F.percentile_approx("doc_id", shares, 1000)).first()[0] if shares else None
    edges = [None, *sorted(set(cuts or [])), None]
    parts = []
    for low, high in zip(edges, edges[1:]):
        part = F.lit(True)
        if low is not None:
            part = F.col("doc_id") > low
        if high is not None:
            part = part & (F.col("doc_id") <= high)
        elif low is not None:
            part = part | F.col("doc_id").isNull()
        parts.append(part)
    return parts


def repeated_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4,
                   fanout: int = 3) -> DataFrame:
    """For each text with lines to drop, ``drops``: one flag per line.

    A line is dropped when its key has at least ``min_chars`` code points and a
    document with a smaller ``doc_id`` holds the same key. Rows that share a
    ``doc_id`` count as one document. Returns ``doc_id``, ``text_hash`` and
    ``drops``, which fit the rows of ``docs`` with that id and text.
    """
    spark = docs.sparkSession
    location = new_checkpoint_location(spark, "line_runs")
    runs = LineRuns(spark, f"{location}/runs", fanout)
    marked = []
    conditions = _batches(docs, batches)
    for k, condition in enumerate(conditions):
        key = line_key(F.col("line"))
        lines = (docs.where(condition)
                 .select("doc_id", F.xxhash64("text").alias("text_hash"),
                         F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
                 .select("doc_id", "text_hash", "pos",
                         F.when(F.char_length(key) >= min_chars, key).alias("key"))
                 .select("doc_id", "text_hash", "pos",
                         F.when(F.col("key").isNotNull(), F.xxhash64("key")).alias("h1"),
                         F.when(F.col("key").isNotNull(),
                                F.xxhash64(F.lit(1), "key")).alias("h2")))
        lines.write.parquet(f"{location}/lines-{k}")  # texts are read and split once
        lines = spark.read.schema(lines.schema).parquet(f"{location}/lines-{k}")
        # Smallest holder in this batch; ids are null only in the last places.
        owners = (lines.where("h1 is not null").groupBy("h1", "h2")
                  .agg(F.min("doc_id").alias("owner"),
                       (F.max(F.coalesce("doc_id", F.lit((1 << 63) - 1)))
                        > F.min(F.coalesce("doc_id", F.lit((1 << 63) - 1)))).alias("shared")))
        seen = runs.hashes()
        if seen is None:
            owners = owners.withColumn("old", F.lit(False))
        else:
            owners = (owners.hint("merge").join(seen.withColumn("old", F.lit(True)), ["h1", "h2"], "left")
                      .withColumn("old", F.coalesce("old", F.lit(False))))
        owners.write.parquet(f"{location}/owners-{k}")
        owners = spark.read.schema("h1 long, h2 long, owner long, shared boolean, old boolean") \
            .parquet(f"{location}/owners-{k}")
        if k + 1 < len(conditions):
            runs.add(owners.where("not old").select("h1", "h2"))
        repeats = owners.where("old or shared")
        drop = F.col("old") | (F.col("shared") & ~F.col("doc_id").eqNullSafe(F.col("owner")))
        place = ["doc_id", "text_hash", "pos"]
        marked.append(lines.where("h1 is not null").join(repeats, ["h1", "h2"], "left")
                      .select(*place, F.coalesce(drop, F.lit(False)).alias("drop")))
        # Short lines have no key; joined as well, they would all meet in one task.
        marked.append(lines.where("h1 is null").select(*place, F.lit(False).alias("drop")))
    flags = reduce(DataFrame.unionByName, marked)
    return (flags.groupBy("doc_id", "text_hash")
            .agg(F.collect_set(F.struct("pos", "drop")).alias("flags"), F.max("drop").alias("any"))
            .where("any")
            .select("doc_id", "text_hash", F.sort_array("flags")["drop"].alias("drops")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4,
                        fanout: int = 3) -> DataFrame:
    """``docs`` with ``text`` freed of lines that an earlier document holds, and
    the counts ``n_lines`` (before) and ``n_dropped``.

    A null or empty text is one empty line and stays. Lines whose key is shorter
    than ``min_chars`` always stay. All rows and other columns are kept; columns
    named like the counts are replaced.
    """
    own = unused_name(docs, "found")
    found = (repeated_lines(docs.select("doc_id", "text"), min_chars, batches, fanout)
             .select(F.struct("doc_id", "text_hash", "drops").alias(own)))
    drops = F.col(f"{own}.drops")
    lines = F.split("text", "\n", -1)
    kept = F.filter(F.arrays_zip(lines.alias("line"), drops.alias("drop")), lambda x: ~x["drop"])
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col(f"{own}.doc_id"))
                       & (F.xxhash64("text") == F.col(f"{own}.text_hash")), "left")
    return joined.withColumns({
        "n_lines": F.when(F.col("text").isNull(), 1).otherwise(F.size(lines)).cast("long"),
        "n_dropped": F.coalesce(F.size(F.filter(drops, lambda x: x)), F.lit(0)).cast("long"),
        "text": F.when(drops.isNull(), F.col("text"))
        .otherwise(F.array_join(F.transform(kept, lambda x: x["line"]), "\n"))}).drop(own)
