import re

import numpy as np
from pyspark.sql import functions as F

from normsmith.llm.phrase_index import PhraseIndex, find_passages, phrases, without_spans

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items, width=10):
    out = []
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - width + 1) if w else 0):
            windows.setdefault(tuple(w[k:k + width]), set()).add(item)
    lengths = {len(w) for w in windows}
    for doc_id, text in docs:
        w = words(text)
        hit, found = set(), set()
        for n in lengths:
            for k in range(len(w) - n + 1):
                if (owners := windows.get(tuple(w[k:k + n]))) is not None:
                    hit.update(range(k, k + n))
                    found |= {str(i) for i in owners if i is not None}
        out.append((doc_id, len(w), len(hit), sorted(found)))
    return sorted(out, key=str)


def actual(docs, benchmark, **options):
    rows = find_passages(docs, benchmark, **options).select("doc_id", "hits.*").collect()
    return sorted(((r.doc_id, r.n_words, sum(s.end - s.start for s in r.spans), r["items"])
                   for r in rows), key=str)


def test_small_rows(spark, documents):
    passage = "The quick brown fox jumps over the lazy dog near old mill number 42"
    items = [(1, passage), (2, "tiny item"), (3, None), (4, "..."), (None, "without any id"),
             (10, passage + " and more"), (1, passage)]
    docs = [(1, "Before " + passage.upper() + ", after"), (2, passage.replace("lazy", "busy")),
            (3, None), (4, ""), (5, "tiny, ITEM tiny item without any id"), (5, "tiny item"),
            (None, passage), (6, (passage + " x ") * 3000), (7, "tiny " * 5000 + "item"),
            (8, "the quick brown fox jumps over the lazy dog"), (9, "!!"),
            (11, "été " + passage.replace(" ", "\n"))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert actual(documents(docs), benchmark) == expected(docs, items)
    assert actual(documents(docs), benchmark, block_chars=40) == expected(docs, items)
    assert actual(documents(docs), benchmark.limit(0)) == expected(docs, [])
    assert actual(documents([]), benchmark) == []


def test_given_tables(spark, small_documents, small_dir, odd_documents, odd_dir):
    for docs, folder in ((small_documents, small_dir), (odd_documents, odd_dir)):
        benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
        rows = [(r.doc_id, r.text) for r in docs.collect()]
        items = [(r.item_id, r.text) for r in benchmark.collect()]
        assert actual(docs, benchmark) == expected(rows, items)


def test_index_finds_every_place():
    rng = np.random.default_rng(3)
    symbols = rng.integers(0, 4, 500)
    symbols[-1] = 0
    wanted = phrases([("i", "a b a"), ("j", "c a"), ("k", "b")], 3)
    found = sorted(zip(*(x.tolist() for x in PhraseIndex(symbols, 3).find(wanted))))
    brute = sorted((w, k) for w in range(len(wanted.windows)) for k in range(500)
                   if symbols[k:k + wanted.lengths[w]].tolist()
                   == wanted.windows[w, 3 - wanted.lengths[w]:].tolist())
    assert found == brute


def test_cut_text_holds_no_passage(spark, documents):
    benchmark = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    docs = find_passages(documents([(1, "É, One two; THREE... four"), (2, None), (3, "one two"),
                                    (4, "one two three")]), benchmark)
    texts = docs.select(without_spans(F.col("text"), F.col("hits.spans"))).collect()
    assert [r[0] for r in texts] == ["É, ... four", None, "one two", ""]
