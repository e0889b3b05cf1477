"""Rows that are moved once for many groupings, or in bounded tasks."""

from pyspark.sql import functions as F

from normsmith.fds import FD
from normsmith.operators.decompose import decompose, drop_dependents, lossless_check
from normsmith.operators.dependencies import key_violations, validate_fds
from normsmith.operators.discovery import fd_discovery
from normsmith.operators.profile import dedupe_exact_rows
from normsmith.operators.store import store_together
from normsmith.plans import retail
from normsmith.plans.common import RETAIL_SPEC, spec
from normsmith.streaming.jobs import CSV_LINES_SCHEMA, stream_csv_ingest


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def made_up_lines(spark):
    return spark.range(3000).selectExpr("id div 3 AS invoice", "id % 7 AS code", "id % 7 * 2 AS price",
                                        "CASE WHEN id % 5 > 0 THEN id % 2 END AS customer")


def test_rows_stored_together_are_grouped_without_a_shuffle(spark, capsys):
    lines = made_up_lines(spark)
    stored, column = store_together(lines, "rows_together", "lines")
    assert column == "invoice" and sorted(stored.collect(), key=str) == sorted(lines.collect(), key=str)
    assert "Exchange" not in plan_of(stored.select("invoice", "customer").distinct(), capsys)


def test_one_frequent_value_does_not_fill_a_bucket(spark):
    lines = spark.range(3000).selectExpr("CASE WHEN id % 2 = 0 THEN id END AS invoice", "id % 7 AS code")
    stored, column = store_together(lines, "rows_together", "half_null")
    assert column is None and stored.count() == 3000


def test_checks_of_rows_stored_together_find_the_same(spark):
    lines = made_up_lines(spark)
    stored, column = store_together(lines, "rows_together", "checked")
    fds = [FD.of("code", "price"), FD.of("invoice", "customer"), FD.of(["invoice", "code"], ["price", "customer"])]
    assert validate_fds(stored, fds, column).collect() == validate_fds(lines, fds).collect()
    assert fd_discovery(stored, 3, column).collect() == fd_discovery(lines, 3).collect()


def test_lines_with_unified_spellings_move_once(spark, small_dir, capsys):
    retail.unify_spellings_job(spark, small_dir, "spellings_once").count()
    lines, stored = retail.retail_split(spark, small_dir), spark.table("spellings_once.unified_lines")
    assert "Exchange" not in plan_of(stored.select("invoice_no", "stock_code", "quantity").distinct(), capsys)
    _, fd_spec = spec(spark, small_dir, RETAIL_SPEC)
    broken = [[r.violating_groups for r in validate_fds(df, fd_spec.fds).orderBy("fd_no").collect()]
              for df in (lines, stored.select(*lines.columns))]
    report = spark.table("spellings_once.spelling_report").orderBy("fd_no").collect()
    assert [[r.groups_before for r in report], [r.groups_after for r in report]] == broken


def test_spellings_where_one_invoice_has_half_of_the_lines(spark, small_dir, scratch_dir):
    for table in ("fd_specs", "enrollments"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").write.parquet(f"{scratch_dir}/{table}.parquet")
    lines = spark.read.parquet(f"{small_dir}/invoice_lines.parquet")
    lines.withColumn("invoice_no", F.when(F.col("quantity") % 2 == 0, F.col("invoice_no"))).write.parquet(
        f"{scratch_dir}/invoice_lines.parquet")
    usual = retail.unify_spellings_job(spark, small_dir, "spellings_usual").where("table_name IN ('table_1', 'table_2')")
    found = retail.unify_spellings_job(spark, scratch_dir, "spellings_hot").where("table_name IN ('table_1', 'table_2')")
    assert sorted(found.collect(), key=str) == sorted(usual.collect(), key=str)
    assert not [c for c in spark.catalog.listColumns("spellings_hot.unified_lines") if c.isBucket]


def test_whole_rows_are_grouped_in_bounded_tasks(spark, capsys):
    lines = made_up_lines(spark)
    for grouped in (dedupe_exact_rows(lines), key_violations(lines, ["invoice"]), drop_dependents(lines, ["price"])):
        assert "REBALANCE_PARTITIONS_BY_COL" in plan_of(grouped, capsys)


def test_a_lossless_split_is_checked_without_joining_its_source(spark, capsys):
    lines = made_up_lines(spark)
    report = lossless_check(lines, decompose(lines, [FD.of("code", "price")]).tables)
    assert "LeftSemi" not in plan_of(report, capsys) and report.first()["missing_rows"] == 0


def test_many_small_export_files_make_one_batch(spark, scratch_dir):
    lines = spark.createDataFrame([(f"made_up_{i}.csv", 1, f"{i},A,B,1,1/2/2025 3:04,1.5,7,Norway") for i in range(20)],
                                  CSV_LINES_SCHEMA)
    lines.repartition(20, "line").write.option("maxRecordsPerFile", 1).parquet(f"{scratch_dir}/files")
    rows = stream_csv_ingest(spark, "", location=f"{scratch_dir}/run", source=f"{scratch_dir}/files")
    assert rows.count() == 20
    assert spark.read.parquet(f"{scratch_dir}/run/good").select("batch_id").distinct().count() == 1
