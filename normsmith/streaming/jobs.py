"""Streaming jobs.

Every job reads its table folder as a stream with a fixed schema, keeps a
checkpoint under the shared checkpoint root and runs until what is available
has been processed (``availableNow``); run without that trigger it keeps
consuming new files.  Pass the same ``location`` again to resume a job where it
stopped; without one, every call starts afresh and reads all there is.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normsmith.operators import dependencies as deps
from normsmith.operators.column_sets import SET_ID
from normsmith.operators.decompose import fragment_schemas
from normsmith.operators.mutate import clean_changes
from normsmith.plans.common import RETAIL_SPEC, RETAIL_SPLIT, spec
from normsmith.functions.tokens import split_tokens
from normsmith.sources.export_lines import FIELDS, parse_export_lines
from normsmith.sources.tables import INVOICE_COLUMNS, INVOICE_SCHEMA
from normsmith.streaming.io import (BATCH_ID, batch_writer, latest_versions, new_rows_writer,
                                    read_batches, run_available, run_location, table_stream, use_rocksdb_state)

CSV_LINES_SCHEMA = "file_name string, line_no bigint, line string"
LINE_CHANGES_SCHEMA = ("change_id bigint, changed_at timestamp, op string, invoice_no bigint, "
                       "stock_code string, quantity bigint")
GOOD_SCHEMA = "file_name string, line_no bigint, " + ", ".join(f"{n} {t}" for n, t in FIELDS)
REJECTED_SCHEMA = "file_name string, line_no bigint, line string, reason string"


def _start(df: DataFrame, location: str, mode: str, writer=None, fmt: str | None = None,
           available_now: bool = True):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", f"{location}/checkpoint")
    if writer is not None:
        w = w.foreachBatch(writer)
    else:
        w = w.format(fmt).option("path", f"{location}/output")
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def stream_csv_ingest(spark: SparkSession, base_dir: str, location: str | None = None,
                      available_now: bool = True, source: str | None = None,
                      files_per_trigger: int = 256) -> DataFrame:
    """Typed rows of good export lines as files arrive; bad lines with their
    reason go to the ``rejected`` output.  Stateless per batch; a batch takes at
    most ``files_per_trigger`` files, enough to keep all cores busy, and is parsed once for
    both outputs.  ``source`` names a folder new line files arrive
    in (default: the ``csv_lines`` table under ``base_dir``).  With
    ``available_now=False`` the started query is returned and keeps
    consuming new files until stopped."""
    location = location or run_location(spark, "csv_ingest")
    lines = table_stream(spark, base_dir, "csv_lines", CSV_LINES_SCHEMA, files_per_trigger, source)

    def outputs(parsed: DataFrame) -> dict[str, DataFrame]:
        good_cols = ["file_name", "line_no"] + [n for n, _ in FIELDS]
        return {"good": parsed.filter(F.col("reason").isNull()).select(*good_cols),
                "rejected": parsed.filter(F.col("reason").isNotNull())
                .select("file_name", "line_no", "line", "reason")}

    def write(batch: DataFrame, batch_id: int) -> None:
        bad_text = F.when(F.col("reason").isNotNull(), F.col("line"))  # no output has that of good lines
        parsed = parse_export_lines(batch).withColumn("line", bad_text).persist(StorageLevel.DISK_ONLY)
        try:
            batch_writer(location, outputs)(parsed, batch_id)
        finally:
            parsed.unpersist()

    query = _start(lines, location, "append", write, available_now=available_now)
    if not available_now:
        return query
    run_available(query)
    return read_batches(spark, location, "good", GOOD_SCHEMA).drop(BATCH_ID)


def stream_line_changes_state(spark: SparkSession, base_dir: str, location: str | None = None) -> DataFrame:
    """Current state of every changed line from the change feed.

    A streaming aggregation keeps, per line address, the valid change with
    the largest ``(changed_at, change_id)`` — a late change never beats a
    later one, and a repeated delivery cannot change a maximum.  Each batch
    restates the addresses it touched; the result takes each address's
    latest restatement and drops deleted lines.  Invalid changes are written
    by a second, stateless query to the ``rejected`` output.
    """
    location = location or run_location(spark, "line_changes_state")
    use_rocksdb_state(spark)
    changes = clean_changes(table_stream(spark, base_dir, "line_changes", LINE_CHANGES_SCHEMA))
    state = (changes.filter(F.col("reason").isNull())
             .groupBy("invoice_no", "stock_code")
             .agg(F.max_by(F.struct("op", "quantity", "changed_at", "change_id"),
                           F.struct("changed_at", "change_id")).alias("d"))
             .select("invoice_no", "stock_code", "d.op", "d.quantity", "d.changed_at", "d.change_id"))
    q1 = _start(state, f"{location}/state", "update",
                batch_writer(f"{location}/state", lambda b: {"versions": b}))
    rejected = changes.filter(F.col("reason").isNotNull())
    q2 = _start(rejected, f"{location}/rejected", "append",
                batch_writer(f"{location}/rejected", lambda b: {"rows": b}))
    run_available(q1)
    run_available(q2)
    versions = read_batches(spark, f"{location}/state", "versions",
                            "invoice_no bigint, stock_code string, op string, quantity bigint, "
                            "changed_at timestamp, change_id bigint")
    current = latest_versions(versions, ["invoice_no", "stock_code"])
    return current.filter(F.col("op") != "DELETE").select(
        "invoice_no", "stock_code", "quantity", "changed_at", "change_id")


def _split_stream(spark: SparkSession, base_dir: str, files_per_trigger: int | None = None,
                  source: str | None = None) -> DataFrame:
    lines = table_stream(spark, base_dir, "invoice_lines", INVOICE_SCHEMA, files_per_trigger, source)
    for c in RETAIL_SPLIT:
        lines = lines.withColumn(c, F.explode_outer(split_tokens(c)))
    return lines


def stream_fragments_append(spark: SparkSession, base_dir: str, location: str | None = None,
                            source: str | None = None, files_per_trigger: int = 256) -> DataFrame:
    """The four BCNF fragments of the lines, grown as lines stream in.

    A batch takes at most ``files_per_trigger`` new files. Its lines are split into
    fragment rows (tagged, other columns null) and reduced to distinct ones before they
    move, so a fact that many lines repeat burdens no single task. Rows that earlier
    batches stored are left out; only the stored parts that the batch falls in are read for
    that. The stream itself keeps no rows in its state. A batch that runs again after a
    failure replaces its own rows. ``source`` names a folder that new line files arrive in.
    """
    location = location or run_location(spark, "fragments_append")
    _, fd_spec = spec(spark, base_dir, RETAIL_SPEC)
    schemas = fragment_schemas(INVOICE_COLUMNS, fd_spec.fds, "bcnf")
    lines = _split_stream(spark, base_dir, files_per_trigger, source)
    types = dict(lines.dtypes)
    structs = []
    for i, cols in enumerate(schemas):
        fields = [F.lit(f"table_{i + 1}").alias("table_name")]
        fields += [(F.col(c) if c in cols else F.lit(None).cast(types[c])).alias(c) for c in INVOICE_COLUMNS]
        structs.append(F.struct(*fields))
    tagged = lines.select(F.inline(F.array(*structs)))
    run_available(_start(tagged, location, "append", new_rows_writer(location, "fragments")))
    stored_schema = ", ".join(f"{name} {kind}" for name, kind in tagged.dtypes)
    return read_batches(spark, location, "fragments", stored_schema).select("table_name", *INVOICE_COLUMNS)


def stream_fd_violation_monitor(spark: SparkSession, base_dir: str, location: str | None = None) -> DataFrame:
    """Violating determinant groups and rows per declared dependency over all
    lines seen so far.

    The stream keeps one count per distinct ``X ∪ Y`` fact of each
    dependency (streaming state); each batch restates the facts it changed,
    and the report reads the latest count of every fact and aggregates by
    determinant and dependency.
    """
    location = location or run_location(spark, "fd_violation_monitor")
    use_rocksdb_state(spark)
    _, fd_spec = spec(spark, base_dir, RETAIL_SPEC)
    lines = _split_stream(spark, base_dir)
    facts = deps.fact_counts(lines, fd_spec.fds)
    run_available(_start(facts, location, "update", batch_writer(location, lambda b: {"facts": b})))
    fact_schema = ", ".join([f"{SET_ID} int"] + [f"{n} {t}" for n, t in facts.dtypes if n != SET_ID])
    stored = read_batches(spark, location, "facts", fact_schema)
    keys = [c for c in facts.columns if c != "c"]
    current = latest_versions(stored, keys)
    batch_shape = spark.createDataFrame([], INVOICE_SCHEMA)
    groups = deps.determinant_groups(batch_shape, fd_spec.fds, facts=current)
    per_fd = groups.groupBy(SET_ID).agg(
        F.count_if(F.col("n_y") > 1).alias("violating_groups"),
        F.sum(F.when(F.col("n_y") > 1, F.col("rows")).otherwise(0)).alias("violating_rows"))
    numbers = spark.createDataFrame([(i, i + 1) for i in range(len(fd_spec.fds))], f"{SET_ID} int, fd_no int")
    return numbers.join(per_fd, SET_ID, "left").select(
        "fd_no", F.coalesce("violating_groups", F.lit(0)).cast("bigint").alias("violating_groups"),
        F.coalesce("violating_rows", F.lit(0)).cast("bigint").alias("violating_rows"))


def stream_hourly_change_counts(spark: SparkSession, base_dir: str, location: str | None = None) -> DataFrame:
    """Changes per UTC hour of ``changed_at`` and operation (INSERT, UPDATE,
    DELETE or INVALID), each change_id once.

    No watermark is set: a change counts in its own hour however late it
    arrives, so the de-duplication and window states are kept (in RocksDB)
    rather than expired.
    """
    location = location or run_location(spark, "hourly_change_counts")
    use_rocksdb_state(spark)
    changes = table_stream(spark, base_dir, "line_changes", LINE_CHANGES_SCHEMA).dropDuplicates(["change_id"])
    op = F.upper(F.trim(F.col("op")))
    op = F.when(op.isin("INSERT", "UPDATE", "DELETE"), op).otherwise(F.lit("INVALID"))
    counts = (changes.groupBy(F.window("changed_at", "1 hour").start.alias("window_start"), op.alias("op"))
              .agg(F.count(F.lit(1)).alias("n_changes")))
    run_available(_start(counts, location, "update", batch_writer(location, lambda b: {"counts": b})))
    stored = read_batches(spark, location, "counts", "window_start timestamp, op string, n_changes bigint")
    return latest_versions(stored, ["window_start", "op"])


# DuckDB statements of the final results, used by the tests.
LINE_CHANGES_STATE_REFERENCE_SQL = """
WITH ch AS (SELECT DISTINCT change_id, changed_at, upper(trim(op)) AS op, invoice_no, stock_code, quantity
            FROM line_changes),
valid AS (SELECT * FROM ch WHERE (op IN ('INSERT', 'UPDATE') AND quantity IS NOT NULL) OR op = 'DELETE'),
last AS (SELECT invoice_no, stock_code, arg_max(struct_pack(op, quantity, changed_at, change_id),
                                                struct_pack(changed_at, change_id)) AS d
         FROM valid GROUP BY invoice_no, stock_code)
SELECT invoice_no, stock_code, d.quantity, d.changed_at, d.change_id FROM last WHERE d.op <> 'DELETE'
"""

HOURLY_CHANGE_COUNTS_REFERENCE_SQL = """
WITH ch AS (SELECT DISTINCT change_id, changed_at, op FROM line_changes)
SELECT date_trunc('hour', changed_at) AS window_start,
       CASE WHEN upper(trim(op)) IN ('INSERT', 'UPDATE', 'DELETE') THEN upper(trim(op)) ELSE 'INVALID' END AS op,
       count(*)::BIGINT AS n_changes
FROM ch GROUP BY ALL
"""
