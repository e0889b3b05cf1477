"""The last known row at a time, and the price audit that uses it."""

import datetime as dt
import random

import pytest
from normsmith.operators.asof import join_last_known, last_known


def test_against_a_search(spark):
    rng = random.Random(8)
    moment = lambda: rng.choice([None, *[dt.datetime(2025, 1, 1) + dt.timedelta(hours=rng.randint(0, 200))] * 9])
    known = [(rng.choice("aaab"), moment(), rng.choice([1.0, 2.0, None]), rng.randint(1, 3)) for _ in range(80)]
    rows = [(i, rng.choice(["a", "b", "c", None]), moment()) for i in range(120)]
    found = join_last_known(spark.createDataFrame(rows, "id int, `a.k` string, at timestamp_ntz"),
                            spark.createDataFrame(known, "`a.k` string, at timestamp_ntz, p double, tie int"),
                            "a.k", "at", "p", ["tie"])
    want = {i: max(((t, tie, p) for key, t, p, tie in known if key == k and t and p and at and t <= at), default=None)
            for i, k, at in rows}
    assert {r.id: r.known and (r.known.time, r.known.value) for r in found.collect()} == {
        i: w and (w[0], w[2]) for i, w in want.items()}


def test_known_rows_move_once_and_null_keys_match_nothing(spark, capsys):
    day = lambda n, hour=0: dt.datetime(2025, 1, n, hour)
    known = [("a", day(1), 1.0), ("a", day(1, 5), 2.0), ("a", day(1, 5), 2.0), ("a", day(3, 9), 3.0), (None, day(1), 9.0)]
    rows = [(1, "a", day(2)), (1, "a", day(2)), (2, "a", day(3)), (3, "a", day(4)), (4, None, day(4)), (5, "a", None)]
    known = spark.createDataFrame(known, "k string, at timestamp_ntz, p double")
    found = join_last_known(spark.createDataFrame(rows, "id int, k string, at timestamp_ntz"), known, "k", "at", "p")
    assert sorted((r.id, r.known and r.known.value) for r in found.collect()) == [
        (1, 2.0), (1, 2.0), (2, 2.0), (3, 3.0), (4, None), (5, None)]
    capsys.readouterr()
    last_known(known, "k", "at", "p").explain()
    assert capsys.readouterr().out.count("Exchange") == 1
