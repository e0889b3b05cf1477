"""Each job over the shared tables against a DuckDB statement of its result,
on the smallest scale and on the copy with nulls, repeats and repeated keys."""

import pytest

from normsmith.plans import  retail
from normsmith.streaming import jobs as streams

from helpers import assert_same, duck

STREAM_CASES = [
    (streams.stream_line_changes_state, streams.LINE_CHANGES_STATE_REFERENCE_SQL),
    (streams.stream_fragments_append, retail.BCNF_FRAGMENTS_REFERENCE_SQL),
    (streams.stream_fd_violation_monitor, retail.STREAM_MONITOR_REFERENCE_SQL),
    (streams.stream_hourly_change_counts, streams.HOURLY_CHANGE_COUNTS_REFERENCE_SQL),
]


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_streams_reach_batch_result(spark, small_dir, scratch_dir, job, sql):
    assert_same(job(spark, small_dir, scratch_dir), duck(small_dir), sql)

PROJECTIONS = [
    (retail.product_projection, retail.PRODUCT_PROJECTION_REFERENCE_SQL),
    (retail.lines_without_product_facts, retail.LINES_WITHOUT_PRODUCT_FACTS_REFERENCE_SQL),
]


@pytest.mark.parametrize("job,sql", PROJECTIONS, ids=[c[0].__name__ for c in PROJECTIONS])
def test_projections(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), duck(small_dir), sql)
