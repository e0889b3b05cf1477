"""Removing long byte strings that occur more than once.

Only some suffixes of each text are sorted: those that begin at anchors. The anchor
of a string is the place in its first ``REACH`` bytes whose eight bytes have the
smallest hash, so equal strings have their anchors at the same place, and at least
``DEPTH`` bytes follow it. Tasks sort the suffixes at their anchors into runs. Runs
travel front-coded: each suffix as the length of the prefix it shares with the one
before, and the rest. A loser tree merges the runs of a range; it remembers shared
prefixes and never compares them again. Anchors whose suffix has no twin are done.

What the others leave open is settled by exact checks of ever smaller groups of
neighbouring strings. If all bytes of a group occur twice, so do its strings. Where
groups differ but have the bytes in common that all their strings share, one group of
each kind is taken apart, down to single strings.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normsmith.llm.common import once, slices, unused_name
from normsmith.session import new_checkpoint_location

LENGTH = 400  # of the strings that may not occur twice
REACH = 320
DEPTH = LENGTH - REACH + 1
GROUP = 16
RUN_BYTES = 1 << 24
STEP = 1 << 21
HOT_SHARE = 1024  # a hash is frequent from this part of all places on
HOT_LANES = 64

RUN = pa.schema([("run", pa.int64()), ("range", pa.int64()), ("shared", pa.binary()),
                 ("rest", pa.binary()), ("entry", pa.list_(pa.int32())),
                 ("twice", pa.list_(pa.bool_())), ("doc_id", pa.list_(pa.int64())),
                 ("text_hash", pa.list_(pa.int64())), ("number", pa.list_(pa.int32())),
                 ("begin", pa.list_(pa.int64())), ("end", pa.list_(pa.int64())),
                 ("anchor", pa.list_(pa.int64())), ("whole", pa.list_(pa.int64()))])
RUN_COLUMNS = ("run long, range long, shared binary, rest binary, entry array<int>, "
               "twice array<boolean>, doc_id array<long>, text_hash array<long>, "
               "number array<int>, begin array<long>, end array<long>, anchor array<long>, "
               "whole array<long>")


def _hash(data: bytes) -> int:
    value = xxhash.xxh3_64_intdigest(data)
    return value - (1 << 64) if value >> 63 else value


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of each run of string starts with the same anchor, and the anchor."""
    starts = len(data) - LENGTH + 1
    if starts <= 0:
        return (np.zeros(0, dtype=np.int64),) * 3
    octets = np.frombuffer(data, dtype=np.uint8)
    grams = np.lib.stride_tricks.sliding_window_view(octets, 8).copy().view("<u8").ravel()
    mixed = grams * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    low, width = mixed, 1
    while width * 2 <= REACH:  # smallest hash of ever wider windows
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:starts], low[REACH - width:][:starts])
    anchor = np.empty(starts, dtype=np.int64)
    cuts = np.flatnonzero(np.diff(low) != 0) + 1
    for b, e in zip([0, *cuts.tolist()], [*cuts.tolist(), starts]):
        same = b + np.flatnonzero(mixed[b:e - 1 + REACH] == low[b])
        # Of equal hashes the leftmost counts, so the anchor moves on where it is passed.
        anchor[b:e] = same[0] if same[0] >= e - 1 else same[np.searchsorted(same, np.arange(b, e))]
    cuts = np.flatnonzero(np.diff(anchor) != 0) + 1
    begins = np.concatenate([[0], cuts])
    return begins, np.concatenate([cuts, [starts]]), anchor[begins]


def _front_code(rows: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Sorted distinct suffixes as shared prefix lengths and remaining bytes."""
    differs = rows[1:] != rows[:-1]
    shared = np.concatenate([[0], differs.argmax(axis=1)]).astype(np.uint16)
    return shared, rows[np.arange(DEPTH) >= shared[:, None]].tobytes()


def _run(run: int, texts: list[tuple], splits: list[bytes]) -> Iterator[dict]:
    """The sorted suffixes of some texts, one row for each range, and a row (range
    -1) that tells where their anchors are."""
    where = defaultdict(list)
    suffixes = []
    for doc_id, text_hash, data in texts:
        for b, e, a in zip(*(x.tolist() for x in anchors(data))):
            suffixes.append(data[a:a + DEPTH])
            for name, value in (("doc_id", doc_id), ("text_hash", text_hash), ("begin", b),
                                ("end", e), ("anchor", a), ("whole", _hash(data[b:e - 1 + LENGTH]))):
                where[name].append(value)
    if not suffixes:
        return
    matrix = np.frombuffer(b"".join(suffixes), dtype=np.uint8).reshape(-1, DEPTH)
    order = np.argsort(matrix.view(f"S{DEPTH}").ravel(), kind="stable")
    matrix = matrix[order]
    new = np.concatenate([[True], (matrix[1:] != matrix[:-1]).any(axis=1)])
    number = np.empty(len(order), dtype=np.int32)
    number[order] = np.cumsum(new) - 1
    yield {"run": run, "range": -1, "number": number, **where}
    twice = np.bincount(number) > 1
    distinct = matrix[new]
    keys = [row.tobytes() for row in distinct]
    cuts = [0, *(bisect_left(keys, split) for split in splits), len(keys)]
    for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a < b:
            shared, rest = _front_code(distinct[a:b])
            yield {"run": run, "range": part, "shared": shared.tobytes(), "rest": rest,
                   "entry": np.arange(a, b, dtype=np.int32), "twice": twice[a:b]}




def _runs(splits: list[bytes]):
    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = TaskContext.get().partitionId() << 32
        texts, held = [], 0
        for batch in batches:
            at = 0
            for part in slices(batch["text"], STEP):
                ids = batch["doc_id"][at:at + len(part)].to_pylist()
                hashes = batch["text_hash"][at:at + len(part)].to_pylist()
                at += len(part)
                for doc_id, text_hash, text in zip(ids, hashes, part):
                    data = (text or "").encode("utf-8")
                    if len(data) >= LENGTH:
                        texts.append((doc_id, text_hash, data))
                        held += len(data)
                    if held >= RUN_BYTES:
                        for row in _run(run, texts, splits):
                            yield pa.RecordBatch.from_pylist([row], RUN)
                        run, texts, held = run + 1, [], 0
        for row in _run(run, texts, splits):
            yield pa.RecordBatch.from_pylist([row], RUN)

    return sort_runs


class _Source:
    """One front-coded run; ``shared`` is the prefix that its next suffix has in
    common with the last one that the merge gave out."""

    def __init__(self, row: dict):
        self.run, self.entry, self.twice = row["run"], row["entry"], row["twice"]
        self.prefixes = np.frombuffer(row["shared"], dtype=np.uint16).tolist()
        self.rest, self.at, self.next = row["rest"], 0, 0
        self.suffix: bytes | None = b""
        self.shared = 0
        self.advance()

    def advance(self) -> None:
        if self.next == len(self.prefixes):
            self.suffix = None
            return
        self.shared = self.prefixes[self.next]
        end = self.at + DEPTH - self.shared
        self.suffix = self.suffix[:self.shared] + self.rest[self.at:end]
        self.at = end
        self.next += 1


def _comes_first(a: _Source, b: _Source) -> bool:
    """Whether ``a`` wins; the loser then knows the prefix it shares with the winner."""
    if a.suffix is None or b.suffix is None:
        return b.suffix is None
    if a.shared != b.shared:
        return a.shared > b.shared
    at = a.shared
    while at < DEPTH:
        x, y = a.suffix[at:at + 8], b.suffix[at:at + 8]
        if x != y:
            differ = int.from_bytes(x, "big") ^ int.from_bytes(y, "big")
            at += len(x) - (differ.bit_length() + 7) // 8
            break
        at += len(x)
    first = at >= DEPTH or a.suffix[at] < b.suffix[at]
    (b if first else a).shared = at
    return first


def merge(sources: list[_Source]) -> Iterator[tuple[_Source, int, bool]]:
    """All suffixes of the sources in order, by a loser tree: the source, the number
    of the suffix in it, and whether it equals the suffix before."""
    n = len(sources)
    losers: list[_Source | None] = [None] * n
    champion = sources[0]
    for k, source in enumerate(sources):  # let the sources in one by one
        node = (k + n) // 2
        while node and losers[node] is not None:
            if _comes_first(losers[node], source):
                losers[node], source = source, losers[node]
            node //= 2
        if node:
            losers[node] = source
        else:
            champion = source
    leaf = {id(source): k for k, source in enumerate(sources)}
    while champion.suffix is not None:
        yield champion, champion.next - 1, champion.shared == DEPTH
        champion.advance()
        node = (leaf[id(champion)] + n) // 2
        while node:
            if _comes_first(losers[node], champion):
                losers[node], champion = champion, losers[node]
            node //= 2


def _twins(rows: list[dict]) -> pa.RecordBatch:
    """By run, the entries of one range whose suffix occurs more than once, and a
    number for each such suffix."""
    found = defaultdict(lambda: ([], []))
    group: list[tuple[_Source, int]] = []
    number = rows[0]["range"] << 40

    def close() -> None:
        if len(group) > 1 or group and group[0][0].twice[group[0][1]]:
            for source, k in group:
                found[source.run][0].append(source.entry[k])
                found[source.run][1].append(number)

    for source, k, same in merge([_Source(row) for row in rows]):
        if not same:
            close()
            group = []
            number += 1
        group.append((source, k))
    close()
    return pa.RecordBatch.from_pydict({
        "run": pa.array(list(found), pa.int64()),
        "entries": pa.array([x for x, _ in found.values()], pa.list_(pa.int32())),
        "suffixes": pa.array([x for _, x in found.values()], pa.list_(pa.int64()))})


def _merge_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and rows[0]["range"] != row["range"]:
                yield _twins(rows)
                rows = []
            rows.append(row)
    if rows:
        yield _twins(rows)


def _surviving(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of the runs whose entries have twins."""
    names = ["doc_id", "text_hash", "begin", "end", "anchor", "whole"]
    for batch in batches:
        for k in range(len(batch)):
            number, entries, suffixes = (batch[c][k].values.to_numpy()
                                         for c in ("number", "entries", "suffixes"))
            suffix = np.full(number.max() + 1, -1)
            suffix[entries] = suffixes
            kept = pa.array(suffix[number] >= 0)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c][k].values.filter(kept) for c in names), pa.array(suffix[number]).filter(kept)],
                [*names, "suffix"])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each open anchor, as far as its strings reach."""
    for batch in batches:
        for k in range(len(batch)):
            data = (batch["text"][k].as_py() or "").encode("utf-8")
            rows = []
            for x in batch["open"][k].as_py():
                low = max(0, x["anchor"] - REACH)
                rows.append(x | {"doc_id": batch["doc_id"][k].as_py(), "low": low,
                                 "text_hash": batch["text_hash"][k].as_py(),
                                 "context": data[low:x["anchor"] + LENGTH]})
            yield pa.RecordBatch.from_pylist(rows, CONTEXT)


CONTEXT = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("begin", pa.int64()),
                     ("end", pa.int64()), ("anchor", pa.int64()), ("low", pa.int64()),
                     ("context", pa.binary())])
CONTEXT_COLUMNS = ("doc_id long, text_hash long, begin long, end long, anchor long, low long, "
                   "context binary")
CHECK = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("anchor", pa.int64()),
                   ("start", pa.int64()), ("part", pa.int64()), ("all", pa.int64()),
                   ("common", pa.int64())])
CHECK_COLUMNS = ("doc_id long, text_hash long, anchor long, start long, part long, all long, "
                 "common long")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of neighbouring strings, counted back from the anchor: hashes of all
    their bytes, if the whole group belongs to the anchor, and of the bytes that its
    strings have in common."""
    for batch in batches:
        rows = []
        for x in batch.to_pylist():
            for part in range((x["anchor"] - x["end"] + 1) // GROUP,
                              (x["anchor"] - x["begin"]) // GROUP + 1):
                last = x["anchor"] - part * GROUP
                first = last - GROUP + 1
                bytes_of = lambda a, b: _hash(x["context"][a - x["low"]:b - x["low"]])
                rows.append({
                    "doc_id": x["doc_id"], "text_hash": x["text_hash"], "anchor": x["anchor"],
                    "start": first, "part": part, "common": bytes_of(last, first + LENGTH),
                    "all": bytes_of(first, last + LENGTH)
                    if x["begin"] <= first and last < x["end"] else None})
        yield pa.RecordBatch.from_pylist(rows, CHECK)


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every single string of the groups that are still open."""
    for batch in batches:
        rows = []
        for x in batch.to_pylist():
            for part in x["parts"]:
                last = x["anchor"] - part * GROUP
                for start in range(max(x["begin"], last - GROUP + 1), min(x["end"], last + 1)):
                    at = start - x["low"]
                    rows.append({"doc_id": x["doc_id"], "text_hash": x["text_hash"], "start": start,
                                 "all": _hash(x["context"][at:at + LENGTH])})
        yield pa.RecordBatch.from_pylist(rows, CHECK)


def _kinds(rows: DataFrame, common: str, whole: str, first: list[str]) -> DataFrame:
    """The different groups (column ``whole``) with the same common bytes: how often
    each occurs, and one row that stands for it. A null group is like no other."""
    known = rows.where(F.col(whole).isNotNull()).groupBy(common, whole).agg(
        F.count("*").alias("n"), F.min(F.struct(*first)).alias("first"))
    return known.unionByName(rows.where(F.col(whole).isNull()).select(
        common, whole, F.lit(1).cast("long").alias("n"), F.struct(*first).alias("first")))


def _varied(kinds: DataFrame, common: str) -> DataFrame:
    """One row for each kind of group that shares common bytes with another kind."""
    several = kinds.groupBy(common).agg(F.count("*").alias("m")).where("m > 1").select(common)
    return kinds.join(several, common, "left_semi").select("first.*")


def _splits(texts: DataFrame) -> list[bytes]:
    """Borders of suffix ranges of about equal size, from a bounded sample."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    share = 1 + size // STEP
    sample = texts.where(F.pmod(F.xxhash64("text_hash", "doc_id"), F.lit(share)) == 0)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch["text"]:
                data = (text.as_py() or "").encode("utf-8")
                yield pa.RecordBatch.from_pydict(
                    {"suffix": pa.array([data[a:a + DEPTH] for a in anchors(data)[2].tolist()],
                                        pa.binary())})

    found = sorted({bytes(r[0]) for r in sample.mapInArrow(pick, "suffix binary").collect()})
    ranges = 1 + size // RUN_BYTES
    return sorted({found[k * len(found) // ranges] for k in range(1, ranges)}) if found else []


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans of bytes that strings of 400 bytes cover which also start elsewhere.

    One row for each text with such strings: ``doc_id``, ``text_hash`` and
    ``spans``, which fit the rows of ``docs`` with that id and text.
    """
    spark = docs.sparkSession
    location = new_checkpoint_location(spark, "suffix_runs")
    key = ["doc_id", "text_hash"]

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{location}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{location}/{name}")

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    splits = _splits(texts)
    runs = stored(texts.mapInArrow(_runs(splits), RUN_COLUMNS), "runs")
    twins = (runs.where("range >= 0").select("run", "range", "shared", "rest", "entry", "twice")
             .repartition(len(splits) + 1, "range").sortWithinPartitions("range", "run")
             .mapInArrow(_merge_ranges, "run long, entries array<int>, suffixes array<long>")
             .groupBy("run").agg(F.collect_list(F.struct("entries", "suffixes")).alias("x"))
             .select("run", F.flatten("x.entries").alias("entries"),
                     F.flatten("x.suffixes").alias("suffixes")))
    found = (runs.where("range = -1").select("run", "number", *key, "begin", "end", "anchor", "whole")
             .join(twins, "run").drop("run")
             .mapInArrow(_surviving, "doc_id long, text_hash long, begin long, end long, "
                         "anchor long, whole long, suffix long"))
    found = stored(found, "found")
    place = [*key, "begin", "end", "anchor"]
    kinds = stored(_kinds(found, "suffix", "whole", place), "kinds")
    around = (_varied(kinds, "suffix").groupBy(*key)
              .agg(F.collect_set(F.struct("begin", "end", "anchor")).alias("open"))
              .withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"}))
    same_text = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    contexts = stored(texts.join(around, same_text).select(*key, "text", "open")
                      .mapInArrow(_contexts, CONTEXT_COLUMNS), "contexts")
    groups = stored(contexts.mapInArrow(_groups, CHECK_COLUMNS), "groups")
    group_kinds = stored(_kinds(groups, "common", "all", [*key, "anchor", "part"]), "group_kinds")
    parts = (_varied(group_kinds, "common").groupBy(*key, "anchor")
             .agg(F.collect_set("part").alias("parts"))
             .withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash", "anchor": "_anchor"}))
    strings = stored(contexts.join(parts, same_text & (F.col("anchor") == F.col("_anchor")))
                     .select(*contexts.columns, "parts").mapInArrow(_strings, CHECK_COLUMNS),
                     "strings")

    def twice(rows: DataFrame, counts: DataFrame, name: str, start: str, end: str) -> DataFrame:
        """Spans of the rows whose hash ``name`` occurs again. Those of frequent hashes are
        dealt over several lanes, so that no task has all their places."""
        frequent = F.col("n") > 1 + rows.count() // HOT_SHARE  # true of fewer than HOT_SHARE hashes
        hot = F.broadcast(counts.where(frequent).select(name, F.lit(HOT_LANES).alias("lanes")))
        lanes = F.when(frequent, F.lit(HOT_LANES)).otherwise(1)
        common = counts.where("n > 1").select(
            name, F.explode(F.sequence(F.lit(0), lanes - 1)).alias("lane"))
        span = F.struct(F.expr(start).alias("start"), F.expr(end).alias("end")).alias("span")
        lane = F.pmod(F.xxhash64(*key, "span"), F.coalesce("lanes", F.lit(1))).cast("int").alias("lane")
        return (rows.where(F.col(name).isNotNull()).select(*key, name, span).join(hot, name, "left")
                .select(*key, name, "span", lane).join(common, [name, "lane"], "left_semi")
                .select(*key, "span"))

    counts = stored(strings.groupBy("all").agg(F.count("*").alias("n")).where("n > 1"), "counts")
    spans = (twice(found, kinds, "whole", "begin", f"end - 1 + {LENGTH}")
             .unionByName(twice(groups, group_kinds, "all", "start", f"start + {GROUP - 1 + LENGTH}"))
             .unionByName(twice(strings, counts, "all", "start", f"start + {LENGTH}")))
    return spans.groupBy(*key).agg(F.sort_array(F.collect_set("span")).alias("spans"))


def _cut(text: Column, spans: Column) -> Column:
    @F.arrow_udf("struct<kept: binary, n_spans: long>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, spans):
            data, kept, at, n = (text.as_py() or "").encode("utf-8"), [], 0, 0
            end = -1
            for s in found.as_py() or []:
                if s["start"] > end:
                    kept.append(data[max(end, 0):s["start"]])
                    n += 1
                end = max(end, s["end"])
            kept.append(data[max(end, 0):])
            out.append({"kept": b"".join(kept), "n_spans": n})
        return pa.array(out, pa.struct([("kept", pa.binary()), ("n_spans", pa.int64())]))

    return once(cut)(text, spans)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``kept``, the bytes of each text outside repeated strings, and
    ``n_bytes``, ``n_removed`` and ``n_spans``, the number of gaps.

    A byte goes if a string of 400 bytes that covers it also starts anywhere else,
    in the same text or another; strings never cross texts. Null texts are empty.
    Rows that repeat are copies of each other. ``kept`` is binary since a gap may
    begin inside a character. Other columns stay; columns of these names are
    replaced.
    """
    own, cut = unused_name(docs, "found"), unused_name(docs, "cut")
    spans = repeated_spans(docs.select("doc_id", "text")).select(
        F.struct("doc_id", "text_hash", "spans").alias(own))
    return (docs.join(spans, F.col("doc_id").eqNullSafe(F.col(f"{own}.doc_id"))
                      & (F.xxhash64("text") == F.col(f"{own}.text_hash")), "left")
            .withColumn(cut, _cut(F.col("text"), F.col(f"{own}.spans")))
            .withColumns({"kept": F.col(f"{cut}.kept"), "n_spans": F.col(f"{cut}.n_spans"),
                          "n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")})
            .withColumn("n_removed", F.col("n_bytes") - F.octet_length("kept"))
            .drop(own, cut))
