"""Packing documents into training sequences of fixed length.

Best-fit decreasing under conflicts: a sequence never holds two copies of one
text, and only so many documents of one source. Open bins are ordered by the room
they have left. Each bin carries one bitmap of its duplicate clusters and one of
the sources that it can't take more of; the search begins at the tightest bin
with enough room and goes on to its successors until one is compatible.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normsmith.llm.common import checkpointed

PLACE = ["doc_id", "piece", "size", "shard", "bin", "position", "bin_used"]
PLACES = ", ".join(f"{name} long" for name in [*PLACE, "no_id"])


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int,
             per_source: int) -> list[int]:
    """The bin of each piece. Pieces come by falling size, none above ``capacity``.
    Source and cluster numbers count from 0; -1 is never in conflict."""
    room: list[tuple[int, int]] = []  # open bins: what is left, bin number
    held_clusters: list[int] = []
    full_sources: list[int] = []
    taken: list[Counter] = []
    out = []
    for size, source, cluster in zip(sizes, sources, clusters):
        source_bit = 1 << source if source >= 0 else 0
        cluster_bit = 1 << cluster if cluster >= 0 else 0
        for at in range(bisect_left(room, (size, -1)), len(room)):
            left, k = room[at]
            if not (held_clusters[k] & cluster_bit or full_sources[k] & source_bit):
                del room[at]
                break
        else:
            left, k = capacity, len(taken)
            held_clusters.append(0)
            full_sources.append(0)
            taken.append(Counter())
        held_clusters[k] |= cluster_bit
        taken[k][source] += 1
        if taken[k][source] >= per_source:
            full_sources[k] |= source_bit
        if left > size:
            insort(room, (left - size, k))
        out.append(k)
    return out


def _pack(capacity: int, per_source: int):
    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        n = frame["pieces"].to_numpy()
        rows = frame.loc[frame.index.repeat(n)].reset_index(drop=True)
        piece = np.arange(len(rows)) - np.repeat(np.cumsum(n) - n, n)
        size = np.minimum(rows["size"].to_numpy() - piece * capacity, capacity)
        rows = rows.assign(piece=piece, size=size)
        rows = rows.sort_values(["size", "doc_id", "cluster", "piece"],
                                ascending=[False, True, True, True], kind="stable")
        source = pd.factorize(rows["source"])[0]
        # Pieces of one text are no copies of each other: number each place of a text.
        cluster = rows.groupby(["cluster", "piece"], sort=False).ngroup().where(rows["size"] > 0, -1)
        bins = best_fit(rows["size"].tolist(), source.tolist(), cluster.tolist(), capacity,
                        per_source)
        rows = rows.assign(bin=bins)
        rows["position"] = rows.groupby("bin").cumcount()
        rows["bin_used"] = rows.groupby("bin")["size"].transform("sum")
        return rows[[*PLACE, "no_id"]]

    return pack


def pack_documents(docs: DataFrame, capacity: int = 2048, per_source: int = 4,
                   shard_rows: int = 5000) -> DataFrame:
    """One row per piece of a document: its bin (``shard``, ``bin``), its
    ``position`` there, its ``size`` in words and how full the bin is.

    Words are parted by ASCII white space. A longer text than ``capacity`` is cut
    into full pieces and a rest, so no word is lost. Rows are numbered and dealt by
    their number into shards of about ``shard_rows`` rows that are packed apart, so
    copies of one text and rows that repeat spread over all shards. Texts that are equal but for case and white space
    are one duplicate cluster. Null sources and texts without words conflict with
    nothing; a document without words has one piece of size 0. Rows that repeat
    are packed as copies.
    """
    normal = F.trim(F.regexp_replace(F.lower("text"), r"[ \t-\r]+", " "))
    measured = (docs.select("doc_id", "source", normal.alias("text"))
                .select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"),
                        F.col("doc_id").isNull().cast("long").alias("no_id"), "source",
                        F.xxhash64("text").alias("cluster"),
                        F.when(F.length("text") > 0,
                               F.length("text") - F.length(F.translate("text", " ", "")) + 1)
                        .otherwise(0).cast("long").alias("size")))
    # Written once: a task that runs again must find the same numbers.
    numbered = checkpointed(measured.withColumn("row", F.monotonically_increasing_id()))
    shards = 1 + numbered.count() // shard_rows
    dealt = (numbered.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards))).drop("row")
             .withColumn("pieces", F.greatest(F.lit(1), F.ceil(F.col("size") / capacity))))
    packed = dealt.groupBy("shard").applyInPandas(_pack(capacity, per_source), PLACES)
    return packed.select(F.when(F.col("no_id") == 0, F.col("doc_id")).alias("doc_id"), *PLACE[1:])
