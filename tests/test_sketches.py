"""Sketch estimates against exact answers computed by DuckDB."""

import pytest

from normsmith.plans import sketches

from helpers import duck

COLUMNS = ["invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price",
           "customer_id", "country"]


@pytest.fixture(scope="module")
def mid_dir(small_dir):
    return small_dir.replace("sf0.001", "sf0.01")


def test_column_cardinality_within_5_percent(spark, mid_dir):
    got = {r.column_name: r.approx_distinct for r in sketches.approx_column_cardinality(spark, mid_dir).collect()}
    con = duck(mid_dir)
    for c in COLUMNS:
        exact = con.execute(f"SELECT count(DISTINCT {c}) FROM invoice_lines").fetchone()[0]
        assert abs(got[c] - exact) <= 0.05 * exact


def test_heavy_customers(spark, mid_dir):
    got = {r.customer_id: r.approx_rows for r in sketches.approx_heavy_customers(spark, mid_dir).collect()}
    con = duck(mid_dir)
    total = con.execute("SELECT count(*) FROM invoice_lines").fetchone()[0]
    exact = dict(con.execute("SELECT customer_id, count(*) FROM invoice_lines WHERE customer_id IS NOT NULL "
                             "GROUP BY 1").fetchall())
    for cust, n in exact.items():
        if n >= 0.01 * total:
            assert cust in got
        if n < 0.005 * total:
            assert cust not in got
    for cust, est in got.items():
        assert abs(est - exact[cust]) <= 0.01 * exact[cust]


def test_line_value_quantiles_rank_bounds(spark, mid_dir):
    rows = sketches.approx_line_value_quantiles(spark, mid_dir).collect()
    values = [v for (v,) in duck(mid_dir).execute(
        "SELECT quantity * unit_price FROM invoice_lines WHERE unit_price IS NOT NULL").fetchall()]
    n = len(values)
    assert [r.p for r in rows] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for r in rows:
        at_most = sum(v <= r.value for v in values)
        at_least = sum(v >= r.value for v in values)
        assert at_most >= (r.p - 0.001) * n and at_least >= (1 - r.p - 0.001) * n


def test_distinct_invoices_by_country(spark, mid_dir):
    got = {r.country: r.approx_invoices for r in sketches.approx_distinct_invoices_by_country(spark, mid_dir).collect()}
    exact = dict(duck(mid_dir).execute("""
        SELECT trim(tok, ' '), count(DISTINCT invoice_no) FROM invoice_lines,
               unnest(coalesce(string_split(country, ','), [NULL])) AS u(tok) GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_key_uniqueness_within_3_percent(spark, mid_dir):
    got = {r.columns: r.approx_ratio for r in sketches.approx_key_uniqueness(spark, mid_dir).collect()}
    con = duck(mid_dir)
    total = con.execute("SELECT count(*) FROM invoice_lines").fetchone()[0]
    for cols in ["stock_code", "customer_id", "invoice_no", "invoice_no,stock_code"]:
        exact = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT {cols} FROM invoice_lines)").fetchone()[0] / total
        assert abs(got[cols] - exact) <= 0.03 * exact


def test_sketch_check_flags_badly_broken_dependency(spark, mid_dir):
    rows = {r.fd_no: r for r in sketches.approx_fd_check_sketch(spark, mid_dir).collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert not rows[2].nearly_holds
    assert all(r.excess >= 0 for r in rows.values())
