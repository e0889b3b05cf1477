"""Batches that are checked as they arrive, and tables that are published together."""

import pytest
from normsmith.operators import fact_ledger
from normsmith.sources.tables import read_table


def test_stopped_batch_is_put_right(spark, monkeypatch):
    from normsmith.fds import FD
    schema, fds = "k int, v int, batch long", [FD.of("k", "v")]
    frame = lambda *rows: spark.createDataFrame(rows, schema)
    numbers = lambda *n: spark.createDataFrame([(k,) for k in n], "batch long")
    fact_ledger.start_ledger(frame((1, 1, 0), (2, 2, 0), (2, 3, 0)).drop("batch"), fds, "ledger")
    batch = frame((1, 1, 5), (1, 7, 5), (2, 9, 5), (3, 1, 5), (3, 2, 6), (3, 3, 6), (4, 1, 6), (4, 2, 6))
    with monkeypatch.context() as patch:  # stops after the facts, before the report
        patch.setattr(fact_ledger, "add_rows", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            fact_ledger.add_batches(spark, batch, numbers(5, 6, 7), fds, "ledger")
    for _ in range(2):
        fact_ledger.add_batches(spark, batch, numbers(5, 6, 7), fds, "ledger")
        assert {tuple(r) for r in spark.table("ledger.batch_report").where("batch > 0").collect()} == {
            (5, 1, 4, 3, 2, 1), (6, 1, 4, 4, 4, 2), (7, 1, 0, 0, 4, 0)}
    assert spark.table("ledger.facts").count() == 10
