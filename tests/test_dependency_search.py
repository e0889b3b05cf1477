import random
from collections import Counter
from itertools import combinations, permutations

from normsmith.operators import discovery


def holds(rows, lhs, target):
    seen = {}
    return all(seen.setdefault(tuple(r[i] for i in lhs), r[target]) == r[target] for r in rows)


def minimal_dependencies(rows, columns, max_lhs):
    found = set()
    for size in range(1, max_lhs + 1):
        for lhs in combinations(range(len(columns)), size):
            for a in set(range(len(columns))) - set(lhs):
                smaller = [s for n in range(1, size) for s in combinations(lhs, n)]
                if holds(rows, lhs, a) and not any(holds(rows, s, a) for s in smaller):
                    found.add((",".join(columns[i] for i in lhs), columns[a]))
    return found


def test_wrong_candidates_fall_before_whole_sets_are_counted(spark, monkeypatch):
    counted, count = [], discovery.set_cardinalities

    def counting(df, sets):
        counted.extend(sets)
        return count(df, sets)

    monkeypatch.setattr(discovery, "set_cardinalities", counting)
    monkeypatch.setattr(discovery, "VALUES_TRIED", (10, 30), raising=False)
    draw = random.Random(5)
    rows = []
    for i in range(400):
        a, b = i % 130, draw.choice([None, 1, 2, 3])
        rows.append((a, b, None if a % 7 == 0 else a % 5, (a + (b or 0)) % 11, draw.randrange(4)))
    columns = ["a", "b", "of_a", "of.both", "free"]
    df = spark.createDataFrame(rows + rows[:20], "a int, b int, of_a int, `of.both` int, free int")
    got = {tuple(r) for r in discovery.fd_discovery(df, 4).collect()}
    assert got == minimal_dependencies(rows, columns, 4)
    assert ("a", "of_a") in got and ("a,b", "of.both") in got
    assert all(len(s) == 1 for s in counted)


def test_closures_count_no_set_of_several_columns(spark, monkeypatch):
    counted, count = [], discovery.set_cardinalities
    monkeypatch.setattr(discovery, "set_cardinalities",
                        lambda df, sets: counted.extend(sets) or count(df, sets))
    rows = [(1, None, "x", 1), (1, None, "x", 2), (2, None, None, 1), (2, 5, None, 2), (2, 5, None, 2)]
    df = spark.createDataFrame(rows, "a int, b int, c string, d int")
    assert discovery.closures(df, [("a",), ("b",), ("a", "d"), ("a",)]) == {
        0: {"a", "c"}, 1: {"b"}, 2: {"a", "b", "c", "d"}, 3: {"a", "c"}}
    assert all(len(s) == 1 for s in counted)


def test_only_near_dependencies_are_counted_on_all_rows(spark, monkeypatch):
    rng, columns = random.Random(4), ["line", "product", "label", "amount", "shop"]
    rows = [(k, p := rng.randrange(300), None if p % 7 == 0 else f"label {p if rng.random() < 0.997 else 5}",
             rng.randrange(40), rng.randrange(3)) for k in range(6000)]
    counted, losses = [], discovery._pair_losses

    def counting(df, pairs, share=1):
        counted.extend(pairs if share == 1 else [])
        return losses(df, pairs, share)

    monkeypatch.setattr(discovery, "_pair_losses", counting)
    found = discovery.approximate_fd_discovery(
        spark.createDataFrame(rows, "line int, product int, label string, amount int, shop int"))
    expected = {}
    for x, a in permutations(range(len(columns)), 2):
        groups = {}
        for r in rows:
            groups.setdefault(r[x], Counter())[r[a]] += 1
        lost = len(rows) - sum(max(g.values()) for g in groups.values())
        if lost / len(rows) <= 0.01:
            expected[columns[x], columns[a]] = lost / len(rows)
    assert {(r.determinant, r.dependent): r.g3 for r in found.collect()} == expected
    assert 0 < expected["product", "label"] and len(counted) <= len(expected) + 2


def test_few_sets_of_any_size_are_checked_on_all_rows(spark, monkeypatch):
    checked, expand = [], discovery.expand
    monkeypatch.setattr(discovery, "expand", lambda df, n, *rest: checked.append(n) or expand(df, n, *rest))
    draw = random.Random(8)
    rows = [(i // 4, i % 4, (i // 4) % 9, *(draw.randrange(3) for _ in range(3))) for i in range(600)]
    columns = ["order", "line", "customer", "a", "b", "c"]
    found = {tuple(r) for r in discovery.fd_discovery(spark.createDataFrame(rows, columns), 5).collect()}
    assert found == minimal_dependencies(rows, columns, 5)
    assert sum(checked) <= 3 * len({determinant for determinant, _ in found})
