"""Storing fragments and changing stored tables."""

import pytest
from normsmith.operators.store import store_tables


def test_store_round_trip_and_rerun(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k bigint, v string")
    store_tables({"t": df}, "store_rt")
    store_tables({"t": df}, "store_rt")
    assert sorted(spark.table("store_rt.t").collect(), key=repr) == sorted(df.collect(), key=repr)


def test_empty_fragment_is_stored(spark):
    df = spark.createDataFrame([], "k bigint")
    store_tables({"empty": df}, "store_empty")
    assert spark.table("store_empty.empty").count() == 0


def test_varchar_store_refuses_long_text(spark):
    df = spark.createDataFrame([("x" * 256,)], "v string")
    with pytest.raises(Exception):
        store_tables({"t": df}, "store_varchar", varchar_length=255)
    ok = spark.createDataFrame([("x" * 255,)], "v string")
    store_tables({"t": ok}, "store_varchar", varchar_length=255)
    assert spark.table("store_varchar.t").first().v == "x" * 255


def test_as_varchar_casts_and_refuses_long_text(spark):
    from normsmith.operators.store import as_varchar
    ok = as_varchar(spark.createDataFrame([(7, "abc", 2.5)], "n bigint, s string, p double"), 255)
    assert ok.dtypes == [("n", "string"), ("s", "string"), ("p", "string")]
    assert tuple(ok.first()) == ("7", "abc", "2.5")
    with pytest.raises(Exception):
        as_varchar(spark.createDataFrame([("y" * 300,)], "s string"), 255).collect()
