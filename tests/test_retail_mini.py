"""The retail sample's shape on invented rows (made up for the test): ten
lines, one of which lists two countries, and one customer under three
countries, so customer_id -> country is false."""

import pytest

from normsmith.fds import FD
from normsmith.operators.decompose import decompose, lossless_check
from normsmith.operators.dependencies import validate_fds

MINI = [
    (101, "10A", "OAK TRAY", 3, "3/4/2011 9:05", 2.50, 1, "Norway, Chile"),
    (101, "11B", "TIN CUP", 3, "3/4/2011 9:05", 1.25, 1, "Norway"),
    (101, "12", "CLAY POT", 3, "3/4/2011 9:05", 4.00, 1, "Peru"),
    (102, "13C", "WOOL RUG", 9, "3/4/2011 9:05", 7.75, 1, "Peru"),
    (103, "14", "CORK MAT", 3, "3/4/2011 9:20", 0.80, 1, "Norway"),
    (104, "15", "IRON PEG", 1, "3/5/2011 10:00", 0.30, 2, "Norway"),
    (105, "16", "SILK FAN", 3, "3/5/2011 10:15", 3.10, 3, "Norway"),
    (106, "17", "PINE BOX", 20, "3/4/2011 14:45", 0.55, 4, "Kenya"),
    (107, "18", "JUTE BAG", 3, "3/5/2011 11:30", 3.10, 5, "Norway"),
    (108, "19", "WAX CANDLE", 40, "3/4/2011 9:50", 1.05, 6, "Norway"),
]
SCHEMA = ("invoice_no bigint, stock_code string, description string, quantity bigint, "
          "invoice_date string, unit_price double, customer_id bigint, country string")
SPEC = [FD.of("stock_code", ["description", "unit_price"]), FD.of("customer_id", "country"),
        FD.of("invoice_no", ["invoice_date", "customer_id"]),
        FD.of(["invoice_no", "stock_code"], "quantity")]


@pytest.fixture(scope="module")
def mini(spark):
    return spark.createDataFrame(MINI, SCHEMA)


def test_bcnf_counts(mini):
    parts = decompose(mini, SPEC, "bcnf", split_columns=("country",))
    counts = {n: t.count() for n, t in parts.tables.items()}
    assert counts == {"table_1": 10, "table_2": 8, "table_3": 8, "table_4": 10}
    assert {r.country for r in parts.tables["table_2"].collect()} == {"Norway", "Chile", "Peru", "Kenya"}


def test_second_nf_keeps_country_with_invoice(mini):
    parts = decompose(mini, SPEC, "2nf", split_columns=("country",))
    assert {n: t.count() for n, t in parts.tables.items()} == {"table_1": 10, "table_2": 10, "table_3": 10}


def test_rejoin_of_broken_split(mini):
    from normsmith.operators.atomic import normalize_1nf
    split = normalize_1nf(mini, ["country"])
    parts = decompose(mini, SPEC, "bcnf", split_columns=("country",))
    report = lossless_check(split, parts.tables).first()
    assert (report.source_rows, report.rejoined_rows, report.missing_rows,
            report.spurious_rows) == (11, 20, 0, 9)


def test_customer_country_is_reported_broken(mini):
    from normsmith.operators.atomic import normalize_1nf
    rows = {r.fd_no: r for r in validate_fds(normalize_1nf(mini, ["country"]), SPEC).collect()}
    assert rows[2].violating_groups == 1
    assert all(rows[i].violating_groups == 0 for i in (1, 3, 4))


def test_unknown_column_fails_before_any_job(mini):
    with pytest.raises(ValueError):
        decompose(mini, [FD.of("stock_code", "colour")], "bcnf")
