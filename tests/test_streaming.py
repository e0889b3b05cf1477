"""Streams restart from their checkpoint without losing or repeating rows."""

from pyspark.sql import functions as F

from normsmith.streaming import jobs
from normsmith.streaming.io import new_rows_writer, read_batches


def write_part(spark, df, folder, table, part):
    path = f"{folder}/{table}.parquet/part={part}"
    df.write.mode("overwrite").parquet(path)
    return path


def test_csv_ingest_resumes_when_more_files_arrive(spark, small_dir, scratch_dir):
    lines = spark.read.parquet(f"{small_dir}/csv_lines.parquet")
    source = f"{scratch_dir}/arrivals"
    location = f"{scratch_dir}/state"
    # The first lines arrive as one file, the stream runs, then the rest arrive.
    early = F.col("line_no") <= 400
    lines.filter(early).write.mode("append").parquet(source)
    first = jobs.stream_csv_ingest(spark, small_dir, location, source=source).count()
    lines.filter(~early).write.mode("append").parquet(source)
    again = jobs.stream_csv_ingest(spark, small_dir, location, source=source)
    full = jobs.stream_csv_ingest(spark, small_dir, f"{scratch_dir}/full")
    assert 0 < first < again.count()
    assert again.count() == full.count()
    assert again.select("file_name", "line_no").distinct().count() == again.count()


def test_rerun_without_new_data_changes_nothing(spark, small_dir, scratch_dir):
    first = jobs.stream_fragments_append(spark, small_dir, scratch_dir).count()
    second = jobs.stream_fragments_append(spark, small_dir, scratch_dir).count()
    assert first == second


def test_fragments_grow_file_by_file_without_repeats(spark, small_dir, scratch_dir):
    lines = spark.read.parquet(f"{small_dir}/invoice_lines.parquet")
    source, location = f"{scratch_dir}/arrivals", f"{scratch_dir}/state"
    early = F.pmod(F.xxhash64("stock_code"), F.lit(3)) > 0
    lines.filter(early).repartition(3).write.parquet(source)
    run = lambda: jobs.stream_fragments_append(spark, small_dir, location, source, files_per_trigger=1)
    first = run().count()
    lines.filter(~early | (F.col("invoice_no") % 2 == 0)).coalesce(1).write.mode("append").parquet(source)
    grown = run()
    whole = jobs.stream_fragments_append(spark, small_dir, f"{scratch_dir}/whole")
    assert first < grown.count() == whole.count() == grown.distinct().count()
    assert grown.exceptAll(whole).isEmpty()


def test_a_batch_that_runs_again_replaces_its_rows(spark, scratch_dir):
    write = new_rows_writer(scratch_dir, "rows")
    frame = lambda rows: spark.createDataFrame(rows, "a int, b string")
    write(frame([(1, "x"), (1, "x"), (None, None)]), 0)
    for _ in range(2):
        write(frame([(1, "x"), (None, None), (None, "y"), (2, None)]), 1)
    write(frame([(2, None)]), 2)
    stored = read_batches(spark, scratch_dir, "rows", "a int, b string").collect()
    assert sorted(((r.a, r.b, r.batch_id) for r in stored), key=str) == sorted(
        [(1, "x", 0), (None, None, 0), (None, "y", 1), (2, None, 1)], key=str)
