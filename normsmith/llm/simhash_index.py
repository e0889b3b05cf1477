"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most two bits differ in at most two of
their eight bytes, so at least six bytes agree in value and position. The
inverted index therefore lists each fingerprint under every choice of six byte
positions with their values: a pair meets in a list exactly when its tally of
shared positional bytes reaches that minimum. The two open bytes leave at most
65,536 fingerprints to a list, whatever the number of documents. Each pair that
meets is verified on its bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normsmith.llm.common import checkpointed, once, slices

SEED = 42
STEP = 1 << 20
# The two byte positions that a list leaves open, and masks of the others.
OPEN_BYTES = list(combinations(range(8), 2))
ALL_BITS = (1 << 64) - 1


def _fingerprint(text: str | None, words: int) -> int:
    found = text.encode("utf-8", "replace").lower().split() if text else []
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]).tolist()
    starts = [0, *ends]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], SEED)
                       for a, b in zip(starts, ends[words - 1:] or ends[-1:])], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column, words: int = 3) -> Column:
    """The fingerprint of a whole text as a signed 64-bit number.

    A bit is set when over half of the word shingles' hashes have it; repeated
    shingles count each time. A text shorter than a shingle counts as one; a null
    text, or one without words, has fingerprint zero.
    """
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = [_fingerprint(t, words) for part in slices(texts, STEP) for t in part]
        return pa.array(np.array(found, dtype=np.uint64).view(np.int64))

    return once(fingerprints)(text)


def _links(max_bits: int):
    """Pairs within each list whose two open bytes differ in at most ``max_bits``."""
    flips = sorted({sum(1 << b for b in bits) for n in range(1, max_bits + 1)
                    for bits in combinations(range(16), n)})

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sizes = frame["members"].map(len).to_numpy()
            prints = np.concatenate(frame["members"].to_list()).astype(np.int64).view(np.uint64)
            low = np.repeat(frame["low"].to_numpy(), sizes).astype(np.uint64)
            high = np.repeat(frame["high"].to_numpy(), sizes).astype(np.uint64)
            row = np.repeat(np.arange(len(frame), dtype=np.uint64), sizes)
            rest = ((prints >> (low * 8)) & 255) | (((prints >> (high * 8)) & 255) << 8)
            code = (row << np.uint64(16)) | rest
            order = np.argsort(code, kind="stable")
            code, prints, low, high = code[order], prints[order], low[order], high[order]
            for flip in flips:
                in_low, in_high = bool(flip & 255), bool(flip >> 8)
                other = code ^ np.uint64(flip)
                at = np.minimum(np.searchsorted(code, other), len(code) - 1)
                hit = (code[at] == other) & (code < other)
                if not in_high:  # one byte differs: many lists hold the pair, one reports it
                    hit &= high == low + 1
                elif not in_low:
                    hit &= (low == 6) & (high == 7)
                if hit.any():
                    yield pd.DataFrame({"a": prints[hit].view(np.int64),
                                        "b": prints[at[hit]].view(np.int64)})

    return search


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """All pairs ``a``, ``b`` of different fingerprints (column ``print``) that
    differ in at most ``max_bits`` bits, each pair once; at most two bits."""
    if not 0 <= max_bits <= 2:
        raise ValueError("the index of six shared bytes finds pairs of at most 2 differing bits")
    keys = []
    for low, high in OPEN_BYTES:
        mask = ALL_BITS ^ (255 << 8 * low) ^ (255 << 8 * high)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(low).alias("low"), F.lit(high).alias("high"),
                             F.col("print").bitwiseAND(F.lit(signed)).alias("bytes")))
    # A fixed number of tasks: few bytes come in, but each fingerprint is listed 28 times.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (prints.select("print").distinct().repartition(tasks)
            .select("print", F.explode(F.array(*keys)).alias("key"))
            .groupBy("key").agg(F.collect_list("print").alias("members"))
            .where(F.size("members") > 1)
            .select("key.low", "key.high", "members")
            .mapInPandas(_links(max_bits), "a long, b long"))


def connected_labels(links: DataFrame) -> DataFrame:
    """For every node of the links ``a``, ``b``, its ``label``: the smallest node
    that it is connected with.

    Alternates two steps on the set of links until it is a star around each
    smallest node: every node points its larger neighbours, then its smaller
    ones, to the smallest node it knows. The set never grows beyond the links.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("u").agg(F.min("v").alias("m"))

    def summary(edges: DataFrame) -> tuple:
        return tuple(edges.select(F.count("*"), F.bit_xor(F.xxhash64("u", "v")),
                                  F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first())

    # Rows point from the larger node u to the smaller node v.
    edges = checkpointed(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                         .where("u <> v").distinct())
    before = None
    while (now := summary(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = smallest(both).withColumn("m", F.least("u", "m"))
        large = (both.where("v > u").join(low, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        low = smallest(large)
        edges = checkpointed(
            large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(low.select("u", F.col("m").alias("v"))).where("u <> v").distinct())
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("label"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct()))


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) as ``doc_id``, ``print`` and ``component_id``,
    the smallest ``doc_id`` that a chain of links leads to.

    Every row is returned. Documents without words have fingerprint zero and link
    like any other. A group in which no document has an id has no component id.
    """
    prints = checkpointed(docs.select("doc_id", simhash(F.col("text"), words).alias("print")))
    firsts = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    labels = connected_labels(fingerprint_links(firsts, max_bits))
    groups = (firsts.join(labels.withColumnRenamed("node", "print"), "print", "left")
              .withColumn("label", F.coalesce("label", "print")))
    components = groups.groupBy("label").agg(F.min("first").alias("component_id"))
    members = groups.join(components, "label").select("print", "component_id")
    return prints.join(members, "print").select("doc_id", "print", "component_id")
