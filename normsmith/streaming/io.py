"""Stream sources over table folders and exactly-once batch sinks."""

from __future__ import annotations

from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from normsmith.session import new_checkpoint_location

BATCH_ID = "batch_id"
ROW_PART = "row_part"
# Parts that stored rows are spread over. A resumed stream must find the same number.
ROW_PARTS = 64
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(spark: SparkSession, base_dir: str, name: str, schema: StructType | str,
                 files_per_trigger: int | None = None, source: str | None = None) -> DataFrame:
    """Stream the rows of table ``name`` with a fixed schema (no inference,
    so a malformed file cannot change types).

    By default the table is ``<base_dir>/<name>.parquet``, one file or a folder
    of files; pass ``source`` to stream a folder that new Parquet files of the
    table arrive in.  ``files_per_trigger`` bounds how many new files one batch takes.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # A stream takes a single file only by a pattern; this one matches nothing else.
    return reader.parquet(source or f"{base_dir.rstrip('/')}/{name}.parque[t]")


def run_location(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job. Only
    a location that the caller names is ever resumed."""
    return new_checkpoint_location(spark, f"streams/{job}")


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (local disk, snapshotted to the
    checkpoint) rather than executor memory, so state can outgrow the heap.
    A provider the session already names is left alone."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def batch_writer(out_dir: str, outputs: Callable[[DataFrame], dict[str, DataFrame]]):
    """A ``foreachBatch`` function writing each named output of a batch to
    ``<out_dir>/<name>/batch_id=<id>``, replacing that folder: a batch that is
    re-run after a failure rewrites the same files, so every batch lands
    exactly once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        for name, df in outputs(batch).items():
            df.write.mode("overwrite").parquet(f"{out_dir}/{name}/{BATCH_ID}={batch_id}")
    return write


def read_batches(spark: SparkSession, out_dir: str, name: str, schema: str) -> DataFrame:
    """All batches written by ``batch_writer`` for ``name``, with
    ``batch_id``; empty when no batch was written yet."""
    full = f"{schema}, {BATCH_ID} bigint"
    try:
        return spark.read.schema(full).parquet(f"{out_dir}/{name}")
    except AnalysisException:
        return spark.createDataFrame([], full)


def new_rows_writer(out_dir: str, name: str):
    """A ``foreachBatch`` function writing the distinct rows of a batch that no earlier batch
    wrote, nulls equal, to ``<out_dir>/<name>/batch_id=<id>``. Rows lie in parts by a hash, and
    a batch reads earlier rows of its own parts only. A batch that is re-run compares with
    earlier batches alone and replaces its folder, so every row lands exactly once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, columns = batch.sparkSession, batch.columns
        part = F.pmod(F.xxhash64(*columns), F.lit(ROW_PARTS)).cast("int")
        rows = batch.distinct().withColumn(ROW_PART, part).persist(StorageLevel.DISK_ONLY)
        try:
            parts = [r[0] for r in rows.select(ROW_PART).distinct().collect()]  # at most ROW_PARTS
            schema = ", ".join(f"{n} {t}" for n, t in rows.dtypes)
            earlier = (read_batches(spark, out_dir, name, schema)
                       .where((F.col(BATCH_ID) < batch_id) & F.col(ROW_PART).isin(parts)).alias("earlier"))
            same = [F.col(f"rows.{c}").eqNullSafe(F.col(f"earlier.{c}")) for c in [ROW_PART, *columns]]
            fresh = rows.alias("rows").join(earlier, same, "left_anti")
            (fresh.hint("rebalance", ROW_PART).write.mode("overwrite").partitionBy(ROW_PART)
             .parquet(f"{out_dir}/{name}/{BATCH_ID}={batch_id}"))
        finally:
            rows.unpersist()
    return write


def latest_versions(df: DataFrame, keys) -> DataFrame:
    """From rows that restate a key's current value in each batch, keep the
    row of the latest batch per key (one partial-aggregated pass)."""
    values = [c for c in df.columns if c not in keys and c != BATCH_ID]
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_ID)).alias("v"))
            .select(*keys, *[F.col(f"v.{c}").alias(c) for c in values]))


def run_available(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has processed what was there."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
