import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from normsmith.llm import norm_buckets
from normsmith.llm.norm_buckets import top_products
from normsmith.llm.queries import vector_neighbours

SCHEMA = "vec_id long, vector array<double>"


def expected(rows, every, k=5):
    valid = [(i, v) for i, v in rows if i is not None and v is not None
             and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v in {(i, tuple(v)) for i, v in valid if i % every == 0}:
        found = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in valid
                       if j != i and len(w) == len(v))[:k]
        out += [(i, rank, j, int(-s)) for rank, (s, j) in enumerate(found, 1)]
    return sorted(out)


def actual(frame, every):
    return sorted(map(tuple, top_products(frame, F.col("vec_id") % every == 0).collect()))


def test_small_rows(spark):
    rng = np.random.default_rng(5)
    rows = [(k, [float(x) for x in rng.integers(-9, 9, 6) * (1 + k % 4)]) for k in range(150)]
    rows += [(k, [5.0] * 6) for k in range(200, 260)] + [(k, [0.0] * 6) for k in range(260, 275)]
    rows += [(300, None), (301, [1.0, None, 2.0, 1.0, 1.0, 1.0]), (302, [float("nan")] * 6),
             (303, [float("inf")] * 6), (None, [90.0] * 6), (310, [3.0, 4.0]), (320, [1.0, 2.0]),
             (330, []), (60, [5.0] * 6), (201, [5.0] * 6), (340, [7.0])]
    assert actual(spark.createDataFrame(rows, SCHEMA), 10) == expected(rows, 10)
    assert actual(spark.createDataFrame([], SCHEMA), 10) == []


def test_every_way_of_pruning():
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(8, 12)) * 100
    rows = [(k, [float(round(x)) for x in centres[k % 8] * (0.2 + k % 7) + rng.normal(size=12) * 3])
            for k in range(2000)]
    best = norm_buckets._scan(*(np.array(x) for x in (
        [v for _, v in rows[::20]], [i for i, _ in rows[::20]], [v for _, v in rows],
        [i for i, _ in rows], [-np.inf] * 100)), 5)
    found = sorted(zip([rows[q * 20][0] for q in best.query], best.vec_id.tolist(),
                       best.score.astype(int).tolist()))
    assert found == sorted((i, j, s) for i, _, j, s in expected(rows, 20))


def test_zero_vectors_tie_with_each_other():
    zeros = np.zeros((3, 4))
    best = norm_buckets._scan(zeros[:1], np.array([9]), zeros, np.array([1, 2, 9]), np.array([0.0]), 5)
    assert best.vec_id.tolist() == [1, 2]


def test_vectors_are_stored_exactly_in_few_bytes():
    for values, size in (([-300, 7], 2), ([70000, 7], 4), ([2 ** 40 + 1, 7], 8)):
        vectors = np.array([values] * 3, dtype=np.float64)
        data = norm_buckets._packed(vectors)
        assert len(data) == 6 * size
        assert np.array_equal(norm_buckets._unpacked(pa.py_buffer(data), 3, 2), vectors)


def test_given_tables(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = [(r.vec_id, None if r.embedding is None else [
            x if x is None or not math.isfinite(x) else float(math.floor(256 * x)) for x in r.embedding])
            for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
        assert sorted(map(tuple, vector_neighbours(spark, folder).collect())) == expected(rows, 50)


def test_vectors_that_are_not_finite_take_no_part(spark, scratch_dir):
    rows = [(k, [k / 4, 1.0 - k, 0.5]) for k in range(1, 12)] + [(50, [1.0, -2.0, 3.0])]
    bad = [[float("inf"), 0.0, 0.0], [0.0, float("-inf"), 0.0], [float("nan"), 900.0, 900.0],
           [None, -900.0, 900.0]]
    rows += [(20 + k, v) for k, v in enumerate(bad)] + [(100 + 50 * k, v) for k, v in enumerate(bad)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(
        f"{scratch_dir}/embeddings.parquet")
    scaled = [(k, [x if x is None or not math.isfinite(x) else float(math.floor(256 * x)) for x in v])
              for k, v in rows]
    found = sorted(map(tuple, vector_neighbours(spark, scratch_dir).collect()))
    assert found == expected(scaled, 50) and len(found) == 5


def test_groups_of_short_vectors_are_not_searched(spark, monkeypatch):
    rng = np.random.default_rng(7)
    rows = [(k, [float(x) for x in rng.integers(-9, 9, 8) * 2 ** (k % 16)]) for k in range(3000)]
    searched = []
    pairs = norm_buckets._pairs

    def counted(groups, queries, lanes):
        found = pairs(groups, queries, lanes)
        searched.append(found.select(F.sum(F.size("ids") * F.size("query_ids"))).first()[0])
        return found

    monkeypatch.setattr(norm_buckets, "_pairs", counted)
    assert actual(spark.createDataFrame(rows, SCHEMA), 50) == expected(rows, 50)
    assert sum(searched) < 0.4 * len(rows) * 60
