"""Dependency measures, checked against brute force on small built rows."""

import random
from collections import Counter, defaultdict

import pytest

from normsmith.fds import FD
from normsmith.operators import dependencies as deps
from normsmith.operators import discovery as disc
from normsmith.operators.decompose import decompose, lossless_check, rejoin


def brute_measures(rows, columns, fd):
    idx = {c: i for i, c in enumerate(columns)}
    x = [idx[c] for c in fd.lhs]
    y = [idx[c] for c in fd.rhs if c not in fd.lhs]
    per_x = defaultdict(Counter)
    for r in rows:
        per_x[tuple(r[i] for i in x)][tuple(r[i] for i in y)] += 1
    facts = len({tuple(r[i] for i in x + y) for r in rows})
    bad = [k for k, ys in per_x.items() if len(ys) > 1]
    kept = sum(max(ys.values()) for ys in per_x.values())
    return dict(n_groups=len(per_x), redundant_rows=len(rows) - facts, violating_groups=len(bad),
                violating_rows=sum(sum(per_x[k].values()) for k in bad),
                g3=(1 - kept / len(rows)) if rows else 0.0)


def random_rows(seed, n=60):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        a = rng.choice([1, 2, 3, None])
        b = {1: "x", 2: "y", 3: "z", None: None}[a] if rng.random() < 0.9 else rng.choice(["x", "w", None])
        c = rng.choice(["p", "q", None])
        d = rng.randint(0, 3)
        rows.append((a, b, c, d))
    return rows + rows[:5]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_measures_match_brute_force(spark, seed):
    cols = ["a", "b", "c", "d"]
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, "a int, b string, c string, d int")
    fds = [FD.of("a", "b"), FD.of(["a", "c"], ["d", "b"]), FD.of("c", "c")]
    got = {r.fd_no: r.asDict() for r in deps.fd_measures(df, fds).collect()}
    for i, fd in enumerate(fds, start=1):
        want = brute_measures(rows, cols, fd)
        for key, value in want.items():
            assert got[i][key] == pytest.approx(value), (i, key)


def test_null_differs_from_a_value(spark):
    df = spark.createDataFrame([(1, "a"), (1, None)], "k int, v string")
    row = deps.validate_fds(df, [FD.of("k", "v")]).first()
    assert row.violating_groups == 1 and row.violating_rows == 2


def test_empty_table_gives_zeros(spark):
    df = spark.createDataFrame([], "k int, v string")
    row = deps.fd_measures(df, [FD.of("k", "v")]).first()
    assert (row.n_groups, row.violating_groups, row.g3) == (0, 0, 0.0)


def test_tag_violations_tags_whole_groups(spark):
    df = spark.createDataFrame([(1, "a", 5), (1, "b", 5), (2, "c", 6), (None, "d", 7), (None, "d", 8)],
                               "k int, v string, w int")
    tagged = {(r.k, r.v, r.w): r.violated for r in deps.tag_violations(
        df, [FD.of("k", "v"), FD.of("v", "w")]).collect()}
    assert tagged[(1, "a", 5)] == [1] and tagged[(1, "b", 5)] == [1]
    assert tagged[(2, "c", 6)] == []
    assert tagged[(None, "d", 7)] == [2] and tagged[(None, "d", 8)] == [2]


@pytest.mark.parametrize("seed", [4, 5])
def test_split_rejoins_to_distinct_input_when_fds_hold(spark, seed):
    rng = random.Random(seed)
    city_of = {z: rng.choice(["N", "S"]) for z in range(6)}
    rows = []
    for _ in range(40):
        z = rng.randint(0, 5)
        rows.append((rng.randint(0, 9), z, city_of[z], rng.choice(["u", "v", None])))
    df = spark.createDataFrame(rows, "id int, zip int, city string, tag string")
    fds = [FD.of("zip", "city")]
    parts = decompose(df, fds, "bcnf")
    report = lossless_check(df, parts.tables).first()
    assert report.missing_rows == 0 and report.spurious_rows == 0
    assert report.source_rows == len(set(rows))
    for name, frag in parts.tables.items():
        local = [fd for fd in fds if set(fd.columns()) <= set(frag.columns)]
        if local:
            assert deps.validate_fds(frag, local).first().violating_groups == 0


def test_broken_dependency_gives_spurious_rows(spark):
    df = spark.createDataFrame([(1, "a", "x"), (1, "b", "y")], "k int, v string, w string")
    parts = decompose(df, [FD.of("k", "v")], "bcnf")
    assert rejoin(parts.tables, df.columns).count() == 4
    report = lossless_check(df, parts.tables).first()
    assert (report.missing_rows, report.spurious_rows) == (0, 2)


def test_discovery_matches_brute_force(spark):
    rows = random_rows(7)
    cols = ["a", "b", "c", "d"]
    df = spark.createDataFrame(rows, "a int, b string, c string, d int")
    found = {(r.determinant, r.dependent) for r in disc.fd_discovery(df, 2).collect()}
    holds = lambda lhs, dep: brute_measures(rows, cols, FD.of(lhs, dep))["violating_groups"] == 0
    want = set()
    for x in cols:
        for a in cols:
            if a != x and holds([x], a):
                want.add((x, a))
    for i, x in enumerate(cols):
        for y in cols[i + 1:]:
            for a in cols:
                if a not in (x, y) and holds([x, y], a) and not holds([x], a) and not holds([y], a):
                    want.add((f"{x},{y}", a))
    assert found == want
    approx = {(r.determinant, r.dependent): r.g3 for r in disc.approximate_fd_discovery(df, 1.0).collect()}
    for x in cols:
        for a in cols:
            if a != x:
                assert approx[(x, a)] == pytest.approx(brute_measures(rows, cols, FD.of(x, a))["g3"])


def built_check(df, tables):
    """The lossless check by building the join."""
    source, joined = set(map(tuple, df.collect())), set(map(tuple, rejoin(tables, df.columns).collect()))
    return (len(source), len(joined), len(source - joined), len(joined - source))


def test_counted_check_matches_built_join_when_a_fragment_loses_rows(spark):
    rows = [(1, "a", "x", 10), (1, "a", "y", 11), (2, "b", "x", 12), (3, None, None, 13), (3, None, None, 13)]
    df = spark.createDataFrame(rows, "k int, v string, w string, q int")
    parts = decompose(df, [FD.of("k", "v"), FD.of("v", "w")], "bcnf")
    tables = dict(parts.tables)
    first = next(iter(tables))
    tables[first] = tables[first].filter("k IS NULL OR k <> 2")
    assert tuple(lossless_check(df, tables).first()) == built_check(df, tables)
    assert built_check(df, tables)[2] > 0


@pytest.mark.parametrize("split", [
    ["a b", "b c", "c a d"], ["a b", "b c", "c d", "d a"], ["a b c", "b c d", "a d", "e a"],
    ["a b e", "b c e", "a c"], ["a b c d e", "a b"]])
def test_circular_splits(spark, split):
    rng = random.Random(len(split[0]))
    rows = [tuple(rng.choice([None, 1, 2, 3]) for _ in "abcde") for _ in range(25)]
    df = spark.createDataFrame(rows, "a int, b int, c int, d int, e int").select(
        *sorted(set("".join(split)) - {" "}))
    tables = {f"t{i}": df.select(*columns.split()).distinct() for i, columns in enumerate(split)}
    assert tuple(lossless_check(df, tables).first()) == built_check(df, tables)
