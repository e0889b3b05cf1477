"""Cutting and typing export lines: odd lines, and a plan that Java can compile."""

import re
from normsmith.streaming import jobs
from normsmith.streaming.io import read_batches

# Lines made up for the test, each with the reason it is bad for, if any.
LINES = [
    ("1,A1,MUG,3,1/2/2024 9:05,1.5,12,Peru", None),
    ('"1","A1","MUG, ""BIG""","3","1/2/2024 9:05","1.5","12","Peru"', None),
    ('1,A1,6" PLATE,3,1/2/2024 9:05,1.5,12,Peru', None),
    (",,,,,,,\r", None),
    (",,,,,,,,", "expected 8 fields, found 9"),
    ("\t", "expected 8 fields, found 1"),
    ("\r\r", "expected 8 fields, found 1"),
    ('1,"A1,MUG,3,1/2/2024 9:05,1.5,12,Peru', "unbalanced quotes"),
    ("99999999999999999999,A1,MUG,3,1/2/2024 9:05,1.5,12,Peru", "bad invoice_no"),
    ("1,A1,MUG,x,1/2/2024 9:05,y,z,Peru", "bad quantity"),
    ("1,A1,MUG,3,1/2/2024 9:05,1.5d,12,Peru", "bad unit_price"),
]


def made_up(spark):
    rows = [("f", i, line) for i, (line, _) in enumerate(LINES)] + [("f", 98, "\r"), ("f", 99, None)]
    return spark.createDataFrame(rows, jobs.CSV_LINES_SCHEMA)


def test_stream_divides_a_batch_into_good_and_rejected_lines(spark, scratch_dir):
    made_up(spark).write.parquet(f"{scratch_dir}/arrivals")
    location = f"{scratch_dir}/state"
    good = jobs.stream_csv_ingest(spark, scratch_dir, location, source=f"{scratch_dir}/arrivals")
    bad = read_batches(spark, location, "rejected", jobs.REJECTED_SCHEMA)
    assert {r.line_no for r in good.collect()} == {i for i, (_, reason) in enumerate(LINES) if reason is None}
    assert {(r.line_no, r.line, r.reason) for r in bad.collect()} == {
        (i, line.removesuffix("\r"), reason) for i, (line, reason) in enumerate(LINES) if reason}
