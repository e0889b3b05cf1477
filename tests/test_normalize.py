"""Normalizing an invented table in one call, and settling its contradictions."""

import pytest

from normsmith.fds import FD
from normsmith.operators.repair import majority_facts

FDS = [FD.of("city", "country"), FD.of("person", ["name", "city"])]


@pytest.fixture(scope="module")
def visits(spark):
    rows = [(1, "Ann", "Oslo", "Norway", d) for d in range(3)] + [(2, "Bo", "Lima", "Peru", 1)]
    return spark.createDataFrame(rows, "person long, name string, city string, country string, day long")


def names(spark, database):
    return sorted(t.name for t in spark.catalog.listTables(database)) if spark.catalog.databaseExists(
        database) else []


def test_most_common_fact_stays(spark):
    rows = [("a", 1), ("a", 2), ("a", 2), ("b", 5), ("b", None), (None, 7), (None, 7)]
    kept, given_up = majority_facts(spark.createDataFrame(rows, "k string, v long"), FD.of("k", "v"))
    assert sorted(map(tuple, kept.collect())) == [("a", 2, 2, 1), ("b", None, 1, 1)]
    assert sorted(map(tuple, given_up.collect()), key=repr) == [("a", 1, 1), ("b", 5, 1), (None, 7, 2)]
