"""Finding benchmark passages in documents with an FM-index.

The texts of a task form shards. Each shard's words become a compressed suffix
index: the Burrows-Wheeler transform in a wavelet matrix for rank queries, and a
sample of suffix positions. All benchmark windows are searched backwards in it,
word by word, without scanning the texts again; occurrences are located from the
samples and merged into spans of words to remove.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normsmith.llm.common import once, slices, words_of

SHARD_BYTES = 1 << 21
SAMPLE_EVERY = 8
# The same words as words_of(), found in the text as written.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
HITS = ("struct<n_words: long, spans: array<struct<start: int, end: int>>, "
        "items: array<string>>")
SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
HIT_TYPE = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(SPAN_TYPE)),
                      ("items", pa.list_(pa.string()))])


@dataclass(frozen=True)
class Phrases:
    """Distinct benchmark windows as word numbers (from 1, right-aligned, padded
    with 0), and the items that each window belongs to."""

    numbers: dict[bytes, int]
    windows: np.ndarray
    lengths: np.ndarray
    owners: list[list[str]]


def phrases(items: list[tuple[str | None, str | None]], width: int) -> Phrases:
    numbers: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
    for item, text in items:
        ids = [numbers.setdefault(w, len(numbers) + 1) for w in words_of(text)]
        for k in range(max(1, len(ids) - width + 1) if ids else 0):
            owners[tuple(ids[k:k + width])].update([item] if item is not None else [])
    windows = np.zeros((len(owners), width), dtype=np.int64)
    lengths = np.array([len(w) for w in owners], dtype=np.int64)
    for k, window in enumerate(owners):
        windows[k, width - len(window):] = window
    return Phrases(numbers, windows, lengths, [sorted(x) for x in owners.values()])


class PhraseIndex:
    """FM-index over runs of word numbers; number 0 parts the runs."""

    def __init__(self, symbols: np.ndarray, highest: int):
        order = self._suffix_order(symbols)
        before = symbols[order - 1]  # the last symbol parts runs, so this holds for 0 too
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=highest + 1))])
        self.last_column = before
        self.levels: list[tuple[int, int, np.ndarray]] = []
        column = before
        for bit in reversed(range(max(1, int(highest).bit_length()))):
            ones = (column >> bit) & 1
            count = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, len(column) - int(count[-1]), count))
            column = np.concatenate([column[ones == 0], column[ones == 1]])
        self.sampled = (order % SAMPLE_EVERY == 0) | (before == 0)
        self.slot = np.cumsum(self.sampled) - 1
        self.places = order[self.sampled]

    @staticmethod
    def _suffix_order(symbols: np.ndarray) -> np.ndarray:
        """Suffixes in order, by doubling the length that is sorted; every run
        separator differs from every other, so no comparison crosses a run."""
        n = len(symbols)
        rank = symbols + n
        gaps = symbols == 0
        rank[gaps] = np.arange(int(gaps.sum()))
        step = 1
        rank = np.unique(rank, return_inverse=True)[1]
        while True:
            following = np.zeros(n, dtype=np.int64)
            following[:n - step] = rank[step:] + 1
            key = rank * (n + 1) + following
            order = np.argsort(key, kind="stable")
            new = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
            rank = np.empty(n, dtype=np.int64)
            rank[order] = new
            if new[-1] == n - 1 or step >= n:
                return order
            step *= 2

    def step_back(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The rows whose suffix begins with ``symbol`` before the suffixes of
        the rows up to ``row``: one rank query in the wavelet matrix."""
        start = np.zeros_like(row)
        for bit, zeros, count in self.levels:
            one = (symbol >> bit) & 1 == 1
            row = np.where(one, zeros + count[row], row - count[row])
            start = np.where(one, zeros + count[start], start - count[start])
        return self.first[symbol] + row - start

    def find(self, wanted: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences: window numbers and places in the indexed symbols."""
        live = np.arange(len(wanted.windows))
        low = np.zeros(len(live), dtype=np.int64)
        high = np.full(len(live), len(self.last_column), dtype=np.int64)
        width = wanted.windows.shape[1]
        for k in range(width):
            moving = live[wanted.lengths[live] > k]
            symbol = wanted.windows[moving, width - 1 - k]
            low[moving] = self.step_back(symbol, low[moving])
            high[moving] = self.step_back(symbol, high[moving])
            live = live[low[live] < high[live]]
        n = high[live] - low[live]
        window = np.repeat(live, n)
        row = np.repeat(low[live] - np.cumsum(n) + n, n) + np.arange(int(n.sum()))
        return window, self._locate(row)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        """Places of rows: step back to a sampled suffix and count the steps."""
        place = np.zeros(len(row), dtype=np.int64)
        open_rows, steps = np.arange(len(row)), 0
        while len(open_rows):
            at = row[open_rows]
            done = self.sampled[at]
            place[open_rows[done]] = self.places[self.slot[at[done]]] + steps
            open_rows, at = open_rows[~done], at[~done]
            row[open_rows] = self.step_back(self.last_column[at], at)
            steps += 1
        return place


def _search_shard(texts: list[str | None], old_spans: list, old_items: list,
                  wanted: Phrases) -> list[dict]:
    """The hits of each text, together with those of earlier searches."""
    words = [words_of(t) for t in texts]
    ends = np.cumsum([0] + [len(w) for w in words])
    found: list[tuple[list, set]] = [([], set()) for _ in texts]
    for own, spans, items in zip(found, old_spans, old_items):
        own[0].extend((s["start"], s["end"]) for s in spans or [])
        own[1].update(items or [])
    if len(wanted.windows) and ends[-1]:
        number = np.fromiter((x for w in words for x in map(wanted.numbers.get, w, repeat(0))),
                             dtype=np.int64, count=int(ends[-1]))
        # Only runs of benchmark words as long as a window can hold one.
        parted = np.zeros(len(number) + len(words) + 1, dtype=np.int64)
        origin = np.arange(len(number)) + np.repeat(np.arange(len(words)), np.diff(ends)) + 1
        parted[origin] = number
        gaps = np.flatnonzero(parted == 0)
        length = np.diff(gaps) - 1
        keep = np.repeat(length >= wanted.lengths.min(), length + 1)
        symbols = np.concatenate([parted[:-1][keep], [0]])
        if len(symbols) > 1:
            at = np.flatnonzero(keep)
            window, place = PhraseIndex(symbols, len(wanted.numbers)).find(wanted)
            place = at[place]
            text = np.searchsorted(ends + np.arange(len(ends)), place, side="left") - 1
            start = place - text - 1 - ends[text]
            for w, t, s in zip(window.tolist(), text.tolist(), start.tolist()):
                found[t][0].append((s, s + int(wanted.lengths[w])))
                found[t][1].update(wanted.owners[w])
    out = []
    for own, (spans, items) in zip(words, found):
        merged: list[list[int]] = []
        for start, end in sorted(spans):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        out.append({"n_words": len(own), "items": sorted(items),
                    "spans": [{"start": a, "end": b} for a, b in merged]})
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10,
                  block_chars: int = 1 << 25) -> DataFrame:
    """``docs`` with ``hits``: the number of words, the merged spans of words
    inside benchmark windows, and the sorted ids of the items found.

    A window is ``width`` consecutive words of an item, or all words of a shorter
    item. The benchmark is searched in blocks of about ``block_chars``
    characters, so what each task holds is bounded. Null texts have no words; an
    item without an id is searched but not listed. All rows and columns of
    ``docs`` are kept, but for a column named ``hits``, which is replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // block_chars
    found = docs.withColumn("hits", F.lit(None).cast(HITS))
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        wanted = spark.sparkContext.broadcast(phrases([tuple(r) for r in block.collect()], width))
        found = found.withColumn("hits", _searcher(wanted)(F.col("text"), F.col("hits.spans"),
                                                           F.col("hits.items")))
    return found


def _searcher(wanted):
    @F.arrow_udf(HITS)
    def search(texts: pa.Array, spans: pa.Array, items: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts, SHARD_BYTES):
            own = slice(len(out), len(out) + len(part))
            out += _search_shard(part, spans[own].to_pylist(), items[own].to_pylist(), wanted.value)
        return pa.array(out, HIT_TYPE)

    return once(search)


def _without_words(text: str | None, spans: list[dict] | None) -> str | None:
    if not spans:
        return text
    words = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for span in spans:
        kept.append(text[at:words[span["start"]][0]])
        at = words[span["end"] - 1][1]
    return "".join([*kept, text[at:]])


def without_spans(text: Column, spans: Column) -> Column:
    """A text without the words of ``spans`` and what stands between them."""
    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([_without_words(t.as_py(), s.as_py()) for t, s in zip(texts, spans)],
                        pa.string())

    return once(cut)(text, spans)
