"""Properties of splits on small random tables that obey random
dependencies: every split rejoins to the distinct input, 3NF keeps every
dependency of a minimal cover inside a fragment (so every declared one is
preserved), and every BCNF fragment satisfies the dependencies it holds."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from normsmith.fds import FD, lost_dependencies, minimal_cover
from normsmith.operators.decompose import decompose, lossless_check
from normsmith.operators.dependencies import validate_fds

COLS = ["c0", "c1", "c2", "c3", "c4"]


@st.composite
def table_with_fds(draw):
    """Dependencies point from lower to higher columns, and each dependent
    column is computed from its determinant, so every dependency holds."""
    fds = []
    for j in range(1, len(COLS)):
        if draw(st.booleans()):
            lhs = draw(st.lists(st.sampled_from(COLS[:j]), min_size=1, max_size=2, unique=True))
            fds.append(FD.of(sorted(lhs, key=COLS.index), COLS[j]))
    n = draw(st.integers(min_value=1, max_value=25))
    rows = []
    for _ in range(n):
        row = {}
        for j, c in enumerate(COLS):
            rule = next((fd for fd in fds if fd.rhs == (c,)), None)
            if rule is None:
                row[c] = draw(st.one_of(st.none(), st.integers(0, 3)))
            else:
                key = tuple(row[x] for x in rule.lhs)
                row[c] = None if key == (None,) * len(key) else hash(key) % 4
        rows.append(tuple(row[c] for c in COLS))
    return rows, fds


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(table_with_fds())
def test_splits_are_lossless_and_keep_facts(spark, data):
    rows, fds = data
    df = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in COLS))
    for form in ("3nf", "bcnf"):
        parts = decompose(df, fds, form)
        report = lossless_check(df, parts.tables).first()
        assert report.missing_rows == 0 and report.spurious_rows == 0, form
        assert report.source_rows == len(set(rows))
        if form == "3nf":
            cover = minimal_cover(fds, COLS)
            assert lost_dependencies(cover, list(parts.schemas.values())) == []
        if form == "bcnf":
            for frag in parts.tables.values():
                inside = [fd for fd in fds if set(fd.columns()) <= set(frag.columns)]
                if inside:
                    assert all(r.violating_groups == 0 for r in validate_fds(frag, inside).collect())
