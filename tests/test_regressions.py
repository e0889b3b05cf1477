"""Inputs of unusual shape or size, and sessions that serve several folders."""

import pytest
from pyspark.sql import functions as F

from normsmith.fds import FD, bcnf_schemas, candidate_keys, closure
from normsmith.operators.specs import parse_fd_specs
from normsmith.plans import discovery, fragment_sql
from normsmith.streaming import jobs


@pytest.fixture(scope="module")
def folder_tables(spark, small_dir, tmp_path_factory):
    """The small tables, each as a folder of several files."""
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in ("line_changes", "invoice_lines", "csv_lines", "fd_specs", "enrollments"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(
            f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    jobs.stream_csv_ingest, jobs.stream_line_changes_state, jobs.stream_fragments_append,
    jobs.stream_fd_violation_monitor, jobs.stream_hourly_change_counts])
def test_streams_read_folder_tables(spark, small_dir, folder_tables, job):
    whole, parts = job(spark, small_dir), job(spark, folder_tables)
    assert whole.count() > 0
    assert whole.exceptAll(parts).count() == parts.exceptAll(whole).count() == 0


def test_invoices_of_one_customer_span_tasks(spark):
    rows = [(1, k, f"2024-03-{1 + k % 28:02d} 10:00:00") for k in range(3000)]
    rows += [(2 + k % 50, 5000 + k, "2024-04-01 00:00:00") for k in range(200)]
    frame = spark.createDataFrame(rows, "customer_id long, invoice_no long, t string").select(
        "customer_id", "invoice_no", F.col("t").cast("timestamp_ntz").alias("invoice_time"))
    found = fragment_sql.invoice_gaps(frame).where("customer_id = 1").orderBy("seq").collect()
    order = sorted((t, no) for c, no, t in rows if c == 1)
    assert [r.invoice_no for r in found] == [no for _, no in order]
    assert [r.seq for r in found] == list(range(1, 3001))
    assert [r.prev_invoice_no for r in found] == [None, *[no for _, no in order[:-1]]]
    assert found[0].minutes_since_prev is None and {r.minutes_since_prev for r in found[1:]} == {0, 1440}


def test_invoice_dates_are_read_strictly(spark):
    read = lambda text: spark.createDataFrame([(text,)], "d string").selectExpr(
        fragment_sql.parsed_time_sql("d")).first()[0]
    assert read("3/1/2024 9:05") is not None and read("2024-03-01 10:00:59") is not None
    assert read("3/1/2024 9:05\n") is None and read("2024-03-01 10:00:60") is None


def test_wide_tables_split_quickly():
    columns = [f"c{k}" for k in range(60)]
    fds = [FD((f"c{k}",), (f"c{k + 20}", f"c{k + 40}")) for k in range(20)]
    fragments = bcnf_schemas(columns, fds)
    assert candidate_keys(columns, fds) == [tuple(columns[:20])]
    assert len(fragments) == 21
    for part in fragments:
        for fd in fds:
            inside = closure(fd.lhs, fds) & set(part)
            assert not set(fd.lhs) <= set(part) or inside == set(fd.lhs) or inside == set(part)


def test_dependency_on_three_columns_is_found(spark):
    rows = [(a, b, c, a ^ b ^ c, n) for a in (0, 1) for b in (0, 1) for c in (0, 1) for n in range(3)]
    frame = spark.createDataFrame(rows, "a int, b int, c int, d int, n int")
    assert FD(("a", "b", "c"), ("d",)) in discovery.discovered_dependencies(frame)


def test_commas_in_braces_do_not_end_an_item(spark):
    specs = spark.createDataFrame([(1, "t", "{a,b}->{c}, c->{a,b}"), (2, "t", "{a,b->c"),
                                   (3, "t", "a->b}, b->c}")], "spec_id long, dataset string, fd_text string")
    found = parse_fd_specs(specs, {"t": ["a", "b", "c"]}).orderBy("spec_id", "fd_no").collect()
    assert [(r.lhs, r.rhs, r.status) for r in found] == [
        (["a", "b"], ["c"], "ok"), (["c"], ["a", "b"], "ok"), ([], [], "malformed"),
        (["b"], ["c"], "ok"), ([], [], "malformed")]
