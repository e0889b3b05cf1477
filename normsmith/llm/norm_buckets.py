"""Exact search for the largest inner products.

Vectors are grouped by length. Every query first searches the longest vectors. The
weakest of its best results then tells how long a vector must be to improve them, and
only groups that hold such vectors are joined with the query. Within a group a query
needs at least a certain cosine; this local threshold grows as better results are found
and falls with the lengths in the group. It decides how the group is pruned: by length,
or by the range that the query's largest coordinate allows. What remains is verified by
its full product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from normsmith.llm.common import checkpointed

BLOCK_ROWS = 4096
BUCKET_ROWS = 512
# Copies of a group among which its queries are dealt, so that no task has them all.
LANES = 8
# From this cosine on, the range of one coordinate leaves few vectors, so finding them in
# its sorted values is cheaper than the products of all.
COORDINATE_FROM = 0.999
SLACK = 1e-9
# Stands for the length of a zero vector; the product of two is still no zero.
LEAST_LENGTH = 1e-150
# Sums of whole numbers below this are exact in single precision.
SINGLE_BELOW = 2.0 ** 24
GROUP_COLUMNS = "part long, dim long, longest double, ids array<long>, data binary"
QUERY_COLUMNS = ("block long, query_dim long, low long, high long, query_ids array<long>, "
                 "query_keys array<long>, least array<double>, query_data binary")
FOUND = pa.schema([("query_id", pa.int64()), ("query_key", pa.int64()), ("vec_id", pa.int64()),
                   ("score", pa.int64())])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray]]:
    """Neighbouring rows of one size, that size, and their vectors as a matrix."""
    for batch in batches:
        dims = batch["dim"].to_numpy()
        cuts = {0, *(np.flatnonzero(np.diff(dims)) + 1).tolist(), len(dims)}
        cuts = sorted(cuts | set(range(0, len(dims), BLOCK_ROWS)))
        for a, b in zip(cuts, cuts[1:]):
            rows = batch.slice(a, b - a)
            values = rows["vector"].flatten().to_numpy().astype(np.float64)
            yield rows, int(dims[a]), values.reshape(b - a, int(dims[a]))


def _packed(vectors: np.ndarray) -> bytes:
    """The vectors in the smallest type that holds them exactly."""
    for kind in (np.int16, np.float32):
        with np.errstate(invalid="ignore", over="ignore"):
            small = vectors.astype(kind)
        if np.array_equal(small, vectors):
            return small.tobytes()
    return vectors.tobytes()


def _unpacked(data: pa.Buffer, rows: int, dim: int) -> np.ndarray:
    kind = {2: np.int16, 4: np.float32}.get(data.size // max(rows * dim, 1), np.float64)
    return np.frombuffer(data, kind).reshape(rows, dim).astype(np.float64)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId()
    for rows, dim, vectors in _runs(batches):
        yield pa.RecordBatch.from_pydict(
            {"part": [part], "dim": [dim], "longest": [float(np.linalg.norm(vectors, axis=1).max())],
             "ids": [rows["vec_id"].to_numpy()], "data": [_packed(vectors)]})


def _query_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId()
    for number, (rows, dim, vectors) in enumerate(_runs(batches)):
        yield pa.RecordBatch.from_pydict(
            {"block": [part + number], "query_dim": [dim],
             "low": [int(rows["low"].to_numpy().min())], "high": [int(rows["high"].to_numpy().max())],
             "query_ids": [rows["vec_id"].to_numpy()], "query_keys": [rows["key"].to_numpy()],
             "least": [rows["least"].to_numpy()], "query_data": [_packed(vectors)]})


def _reach(parts: list[Row], longest_only: bool):
    """The first and last group that a query has to search: the one with the longest
    vectors of its size, or all others that can improve its results. Null if none."""
    first, last, longest = (np.array([p[name] for p in parts]) for name in ("first", "last", "longest"))

    @F.arrow_udf("struct<low: long, high: long>")
    def reach(dims: pa.Array, lengths: pa.Array, least: pa.Array) -> pa.Array:
        out = []
        for dim, length, score in zip(dims.to_pylist(), lengths.to_pylist(), least.to_pylist()):
            a, b = int(np.searchsorted(last, dim)), int(np.searchsorted(first, dim, side="right")) - 1
            if longest_only:
                out.append({"low": b, "high": b})
                continue
            needed = score / length * (1 - SLACK) if score > 0 else -np.inf
            open_parts = np.flatnonzero(longest[a:b] >= needed)
            out.append({"low": a + int(open_parts[0]), "high": b - 1} if len(open_parts) else None)
        return pa.array(out, pa.struct([("low", pa.int64()), ("high", pa.int64())]))

    return reach("dim", "length", "least")


class _Best:
    """The best ``k`` results of each query so far."""

    def __init__(self, least: np.ndarray, k: int):
        self.k = k
        self.query = np.zeros(0, dtype=np.int64)
        self.score = np.zeros(0)
        self.vec_id = np.zeros(0, dtype=np.int64)
        self.least = least.copy()  # what a result must reach to count
        self.new: list[tuple[np.ndarray, ...]] = []
        self.n_new = 0

    def add(self, query: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        """Note results; they are ranked once there are as many as queries."""
        self.new.append((query, score, vec_id))
        self.n_new += len(query)
        if self.n_new >= len(self.least):
            self.settle()

    def settle(self) -> None:
        query, score, vec_id = (np.concatenate(x) for x in zip(
            (self.query, self.score, self.vec_id), *self.new))
        self.new, self.n_new = [], 0
        order = np.lexsort((vec_id, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[rank < self.k]
        self.query, self.score, self.vec_id = query[rank < self.k], score[kept], vec_id[kept]
        last = rank == self.k - 1
        self.least[query[last]] = score[order[last]]


def _scan(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
          least: np.ndarray, k: int) -> _Best:
    """The best results of every query among the vectors, from its ``least`` score on."""
    best = _Best(least, k)
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-lengths, kind="stable")
    vectors, ids, lengths = vectors[order], ids[order], lengths[order]
    query_length = np.maximum(np.linalg.norm(queries, axis=1), LEAST_LENGTH)
    focus = np.abs(queries).argmax(axis=1) if queries.shape[1] else np.zeros(len(queries), dtype=int)
    # No part of a product's sum exceeds the product of both lengths.
    kind = np.float32 if lengths.max() * query_length.max() < SINGLE_BELOW else np.float64
    left, right = queries.astype(kind), vectors.astype(kind)
    sorted_shares: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    open_ = np.ones(len(queries), dtype=bool)
    for at in range(0, len(vectors), BUCKET_ROWS):
        own, length = ids[at:at + BUCKET_ROWS], lengths[at:at + BUCKET_ROWS]
        cosine = best.least / (query_length * max(length[0], LEAST_LENGTH))
        open_ &= cosine <= 1 + SLACK  # no vector from here on is long enough for the others
        for q in np.flatnonzero(open_ & (cosine >= COORDINATE_FROM)):
            open_[q] = False  # all vectors that are left are searched at once
            share = queries[q, focus[q]] / query_length[q]
            bound = min(1.0, cosine[q])
            spread = np.sqrt((1 - bound ** 2) * (1 - min(1.0, share ** 2))) + 1e-6
            if focus[q] not in sorted_shares:
                shares = vectors[:, focus[q]] / np.maximum(lengths, LEAST_LENGTH)
                by_share = np.argsort(shares)
                sorted_shares[focus[q]] = shares[by_share], by_share
            shares, by_share = sorted_shares[focus[q]]
            # A vector with at least this cosine keeps the query's largest coordinate near.
            low = np.searchsorted(shares, bound * share - spread) if share > 0 else 0
            high = np.searchsorted(shares, bound * share + spread, "right") if share < 0 else len(shares)
            near = by_share[low:high]
            near = near[(near >= at) & (ids[near] != query_ids[q])]
            score = vectors[near] @ queries[q]
            good = score >= best.least[q]
            if good.any():
                best.add(np.full(int(good.sum()), q), score[good], ids[near[good]])
        wide = np.flatnonzero(open_)
        if not len(wide):
            continue
        # By length: no shorter vector can reach the weakest of these queries.
        needed = (best.least[wide] / query_length[wide]).min() * (1 - SLACK)
        reach = len(length) if needed <= 0 else int((length >= needed).sum())
        if not reach:
            continue
        score = (left if len(wide) == len(left) else left[wide]) @ right[at:at + reach].T
        enough = best.least[wide].astype(kind)
        if reach > k and np.isneginf(enough).any():
            score[query_ids[wide][:, None] == own[:reach]] = -np.inf
            enough = np.maximum(enough, np.partition(score, reach - k, axis=1)[:, reach - k])
        row, column = np.divmod(np.flatnonzero(score >= enough[:, None]), reach)
        other = query_ids[wide[row]] != own[column]
        row, column = row[other], column[other]
        best.add(wide[row], score[row, column].astype(np.float64), own[column])
    best.settle()
    return best


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                dim = batch["dim"][row].as_py()
                ids, query_ids, keys, least = (
                    batch[c][row].values.to_numpy() for c in ("ids", "query_ids", "query_keys", "least"))
                vectors, queries = (_unpacked(batch[c][row].as_buffer(), len(n), dim)
                                    for c, n in (("data", ids), ("query_data", query_ids)))
                best = _scan(queries, query_ids, vectors, ids, least, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[best.query]), pa.array(keys[best.query]),
                     pa.array(best.vec_id), pa.array(best.score.astype(np.int64))], schema=FOUND)

    return search


def _pairs(groups: DataFrame, queries: DataFrame, lanes: int) -> DataFrame:
    """Every block of queries beside every group from its ``low`` to its ``high``."""
    blocks = (queries.repartitionByRange("dim", "low", "vec_id").sortWithinPartitions("dim", "low")
              .select("vec_id", "key", "dim", "low", "high", "least", "vector")
              .mapInArrow(_query_blocks, QUERY_COLUMNS)
              .withColumn("lane", F.col("block") % lanes)
              .withColumn("part", F.explode(F.sequence("low", "high"))))
    lane = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long")))
    # Blocks are few but large rows: too large to send to every task.
    return (groups.withColumn("lane", lane).join(blocks.hint("merge"), ["part", "lane"])
            .where(F.col("dim") == F.col("query_dim")))


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def top_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row that is a query:
    ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers as doubles;
    products are exact up to 2^53. Ties go to the smaller id. A query never finds
    rows of its own id; rows of other sizes are not compared. Rows without id, and
    vectors that are null or hold a null, a NaN or an infinity, take no part. A
    repeated candidate row counts each time, a repeated query once.
    """
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite)
            .select("vec_id", "vector", F.size("vector").cast("long").alias("dim"),
                    F.xxhash64("vector").alias("key"), length.alias("length"),
                    is_query.alias("query")))
    n_parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = checkpointed(
        rows.repartitionByRange(n_parts, "dim", "length", "vec_id").sortWithinPartitions("dim", "length")
        .select("vec_id", "dim", "vector").mapInArrow(_groups, GROUP_COLUMNS))
    queries = checkpointed(rows.where("query").drop("query").dropDuplicates(["vec_id", "key"]))
    # One row for each partition, whatever the number of vectors. Empty partitions have none,
    # so the groups are numbered anew.
    parts = groups.groupBy("part").agg(F.min("dim").alias("first"), F.max("dim").alias("last"),
                                       F.max("longest").alias("longest")).orderBy("part").collect()
    numbers = vectors.sparkSession.createDataFrame(
        [(p.part, k) for k, p in enumerate(parts)], "part long, number long")
    groups = (groups.join(F.broadcast(numbers), "part").drop("part")
              .withColumnRenamed("number", "part"))
    search = lambda pairs: pairs.select(
        "ids", "dim", "data", "query_ids", "query_keys", "least", "query_data").mapInArrow(
        _search(k), "query_id long, query_key long, vec_id long, score long")

    longest = (queries.withColumn("least", F.lit(float("-inf")))
               .withColumn("reach", _reach(parts, True)).select("*", "reach.*"))
    tops = [r[0] for r in longest.select("high").distinct().collect()]  # one for each size of vectors
    found = checkpointed(_ranked(search(
        _pairs(groups.where(F.col("part").isin(tops)), longest, n_parts)), k))
    rest = further_searches(queries, found, parts, k)
    lowest = rest.agg(F.min("low")).first()[0]
    if lowest is not None:
        more = search(_pairs(groups.where(F.col("part") >= lowest), rest, LANES))
        found = _ranked(found.drop("rank").unionByName(more), k)
    return found.select("query_id", "rank", "vec_id", "score")


def further_searches(queries: DataFrame, found: DataFrame, parts: list[Row], k: int) -> DataFrame:
    """Queries that groups of shorter vectors can still improve, with the first and last of
    these groups (``low``, ``high``) and the score to reach (``least``)."""
    least = found.where(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), F.col("query_key").alias("key"),
        F.col("score").cast("double").alias("least"))
    return checkpointed(
        queries.join(least, ["vec_id", "key"], "left")
        .withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
        .withColumn("reach", _reach(parts, False)).where("reach is not null").select("*", "reach.*"))
