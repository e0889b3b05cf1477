"""What each quality filter takes from a corpus, alone and together with others.

Every filter has a sorted list of the rows that fail it, for each part of the corpus
and range of row numbers. One merge over the lists of a range finds which rows fail
which filters; unions and differences of the lists are sums of its counts. So any
order of the filters can be judged without reading the documents again.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normsmith.session import new_checkpoint_location

RANGE_BITS = 16  # a list holds at most 65,536 row numbers
WORD_BREAK = r"[\x20\x09-\x0D]+"
SIZES = pa.schema([("part", pa.string()), ("held", pa.int64()), ("n", pa.int64())])


def failing_lists(flags: DataFrame, names, part: str = "part") -> DataFrame:
    """The numbers of the rows for which the boolean column ``name`` is true, as
    sorted lists: ``part``, ``range``, ``name``, ``rows``. ``flags`` has a column
    ``row`` of distinct numbers. A null flag counts as false."""
    true = F.filter(F.array(*[F.when(F.col(name), F.lit(name)) for name in names]), F.isnotnull)
    return (flags.select(F.col(part).alias("part"), F.shiftright("row", RANGE_BITS).alias("range"),
                         F.explode(true).alias("name"), "row")
            .groupBy("part", "range", "name").agg(F.sort_array(F.collect_list("row")).alias("rows")))


def _gallop(rows: list[int], at: int, end: int) -> int:
    """The first place from ``at`` on that is not below ``end``, found in doubling steps."""
    step = 1
    while at + step < len(rows) and rows[at + step] < end:
        at += step
        step *= 2
    return bisect_left(rows, end, at, min(at + step, len(rows)))


def merged_sizes(lists: dict[int, list[int]]) -> Counter:
    """How many rows each combination of lists holds and no other list: bits of the
    lists' numbers to rows. Stretches that only one list holds are skipped over."""
    sizes: Counter = Counter()
    heads = [[rows[0], 0, 1 << number, rows] for number, rows in lists.items() if rows]
    while heads:
        heads.sort(key=lambda head: head[0])
        low = heads[0][0]
        same = next((k for k, head in enumerate(heads) if head[0] > low), len(heads))
        if same == 1:
            head = heads[0]
            end = _gallop(head[3], head[1], heads[1][0]) if len(heads) > 1 else len(head[3])
            sizes[head[2]] += end - head[1]
            head[1] = end
        else:
            sizes[sum(head[2] for head in heads[:same])] += 1
            for head in heads[:same]:
                head[1] += 1
        for k in reversed(range(same)):
            head = heads[k]
            if head[1] == len(head[3]):
                del heads[k]
            else:
                head[0] = head[3][head[1]]
    return sizes


def _merge(names: list[str]):
    def merge(lists: pa.Table) -> pa.Table:
        sizes = merged_sizes({names.index(name): rows for name, rows in zip(
            lists["name"].to_pylist(), lists["rows"].to_pylist())})
        part = lists["part"][0].as_py()
        return pa.table([[part] * len(sizes), list(sizes), list(sizes.values())], schema=SIZES)

    return merge


def _orders(filters: list[str], marks: list[str]):
    """Judges every order of the filters from the sizes of one part."""
    held = np.arange(1 << len(filters) + len(marks))
    has = lambda number: (held >> number) & 1 == 1
    steps = []
    for order in permutations(range(len(filters))):
        before = 0
        for step, number in enumerate(order, 1):
            steps.append(("".join(filters[k] for k in order), step, number, before))
            before |= 1 << number

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, total, entries in zip(*(batch[c].to_pylist() for c in ("part", "total", "sizes"))):
                sizes = np.zeros(len(held), dtype=np.int64)
                for entry in entries:
                    sizes[entry["held"]] = entry["n"]
                count = lambda which: int(sizes[which].sum())
                found, share = {}, Counter()
                for number, before in {(number, before) for *_, number, before in steps}:
                    fails, earlier = has(number), held & before != 0
                    others = held & ((1 << len(filters)) - 1 - (1 << number)) != 0
                    new = fails & ~earlier
                    found[number, before] = [
                        total - count(fails | earlier), count(new), count(fails & earlier),
                        count(fails & ~others), *[count(new & has(len(filters) + k)) for k in range(len(marks))]]
                    rank = before.bit_count()
                    share[number] += count(new) * factorial(rank) * factorial(len(filters) - 1 - rank)
                rows = [[part, order, step, *found[number, before], share[number]]
                        for order, step, number, before in steps]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [
                        pa.string(), pa.string(), pa.int32(), *[pa.int64()] * (5 + len(marks))])],
                    ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                     *[f"{m}_lost" for m in marks], "shapley"])

    return judge


def audit_filters(flags: DataFrame, filters, marks=(), part: str = "part") -> DataFrame:
    """One row for each part of the corpus, order of the filters and step in it.

    ``filters`` names boolean columns of ``flags``, one letter each, that are true for
    rows failing the filter; ``marks`` names columns that are true for rows whose loss
    is counted apart. A null flag counts as false, a null part is a part of its own, and
    repeated rows count each time. Other columns are ignored. An empty table gives no rows.

    ``filter_order`` joins the filters in the order in which they are applied; at
    ``step`` (from 1) its filter there removes what still fails it. ``kept`` rows remain
    after it, ``removed`` go; ``redundant`` fail it but went earlier; ``unique_fails``
    fail no other filter; ``<mark>_lost`` are marked rows among the removed.
    ``shapley`` is the number of rows the filter removes, summed over all orders.
    """
    filters, marks = list(filters), list(marks)
    spark = flags.sparkSession
    location = new_checkpoint_location(spark, "filter_audit")
    # Stored, so that every list is built from the same row numbers.
    (flags.select(F.col(part).cast("string").alias("part"), *filters, *marks,
                  F.monotonically_increasing_id().alias("row")).write.parquet(location))
    rows = spark.read.parquet(location)
    held = (failing_lists(rows, filters + marks).groupBy("part", "range")
            .applyInArrow(_merge(filters + marks), "part string, held long, n long"))
    total = rows.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select("part", F.lit(-1).alias("held"), "n")
    parts = (held.groupBy("part", "held").agg(F.sum("n").alias("n")).unionByName(total).groupBy("part")
             .agg(F.max(F.when(F.col("held") < 0, F.col("n"))).alias("total"),
                  F.collect_list(F.when(F.col("held") >= 0, F.struct("held", "n"))).alias("sizes")))
    counts = ["kept", "removed", "redundant", "unique_fails", *[f"{m}_lost" for m in marks], "shapley"]
    return parts.mapInArrow(_orders(filters, marks), "part string, filter_order string, step int, "
                            + ", ".join(f"{c} long" for c in counts))


def quality_flags(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Five quality filters on the whole text of every document, true where it fails,
    with its ``source`` as ``part`` (null: empty):

    A: fewer than 200 words; B: fewer than half of the words are distinct; C: more than
    2% capital letters A-Z; D: holds one of ``#$%&*|``; E: the same text as a document with
    a smaller id. Words stand between white space; a null text is empty. Documents
    without id neither fail E nor make others fail it.

    ``good`` and ``toxic`` tell whether ``labels`` has a row of the document with
    ``quality`` or ``toxic`` 1.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    measured = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text")).select(
        "doc_id", "part", F.array_remove(F.split("text", WORD_BREAK), "").alias("words"),
        (F.char_length("text") - F.char_length(F.regexp_replace("text", "[A-Z]+", ""))).alias("capitals"),
        F.char_length("text").alias("length"), F.col("text").rlike("[#$%&*|]").alias("D"),
        F.xxhash64("text").alias("text_key"), F.xxhash64(F.lit(1), "text").alias("text_key_2"))
    location = new_checkpoint_location(spark, "quality_flags")
    measured.select(
        "doc_id", "part", (F.size("words") < 200).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("B"),
        (100 * F.col("capitals").cast("long") > 2 * F.col("length")).alias("C"), "D",
        "text_key", "text_key_2").write.parquet(location)
    rows = spark.read.parquet(location)
    # Joined by id as well as text, so that the copies of a common text spread over all tasks.
    keys = ["text_key", "text_key_2", "doc_id"]
    first = (rows.where("doc_id IS NOT NULL").groupBy(keys[:2]).agg(F.min("doc_id").alias("doc_id"))
             .withColumn("first", F.lit(True)))
    judged = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        *[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(m)
          for c, m in (("quality", "good"), ("toxic", "toxic"))])
    return (rows.join(first, keys, "left").join(judged, "doc_id", "left")
            .select("part", "A", "B", "C", "D",
                    (F.col("doc_id").isNotNull() & F.col("first").isNull()).alias("E"), "good", "toxic"))
