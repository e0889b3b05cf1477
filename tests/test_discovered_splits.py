"""Splits driven by discovered dependencies: every dependency used holds
exactly in the split lines, so both splits must rejoin to exactly the
distinct split lines."""

import pytest

from normsmith.fds import lost_dependencies, minimal_cover
from normsmith.operators.decompose import decompose, lossless_check
from normsmith.operators.dependencies import validate_fds
from normsmith.plans.common import split_table
from normsmith.plans.discovery import discovered_dependencies


@pytest.mark.parametrize("form", ["bcnf", "3nf"])
def test_discovered_splits_are_lossless(spark, small_dir, form):
    split = split_table(spark, small_dir, "invoice_lines")
    fds = discovered_dependencies(split)
    assert fds
    assert all(r.violating_groups == 0 for r in validate_fds(split, fds).collect())
    parts = decompose(split, fds, form)
    report = lossless_check(split, parts.tables).first()
    assert (report.missing_rows, report.spurious_rows) == (0, 0)
    if form == "3nf":
        assert lost_dependencies(minimal_cover(fds, split.columns), list(parts.schemas.values())) == []


def test_broken_columns_are_never_determined(spark):
    from normsmith.operators.discovery import broken_columns, set_cardinalities
    df = spark.range(3000).selectExpr("id % 50 as a", "id % 7 as b", "id % 50 div 2 as c",
                                      "if(id % 3 = 0, null, id % 11) as d")
    sizes = {c: df.select(c).distinct().count() for c in df.columns}
    sets = [("a",), ("b",), ("a", "b"), ("b", "d"), ("c", "d")]
    found = broken_columns(df, sets, sizes, share=4)
    assert "c" not in found[("a",)] | found[("a", "b")] and "b" in found[("a",)]
    for s, columns in found.items():
        for c in columns:
            both = tuple(x for x in df.columns if x in (*s, c))
            cards = set_cardinalities(df, [s, both])
            assert cards[both] > cards[s]
