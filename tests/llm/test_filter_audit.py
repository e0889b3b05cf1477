import random
import re
from itertools import permutations

from normsmith.llm.filter_audit import audit_filters, merged_sizes, quality_flags
from normsmith.llm.queries import filter_interactions

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fails(text, earlier):
    words = WORD.findall(text)
    return {name for name, bad in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search(r"[#$%&*|]", text), "E": earlier}.items() if bad}


def expected(documents, labels):
    """Applies every order to every document."""
    texts, rows = {}, []
    for i, text, *_ in documents:
        if i is not None:
            texts.setdefault(text or "", []).append(i)
    for i, text, source in documents:
        held = {name for j, quality, toxic in labels if j == i and i is not None
                for name, value in (("good", quality), ("toxic", toxic)) if value == 1}
        text = text or ""
        rows.append((source or "", fails(text, i is not None and min(texts[text]) < i), held))
    out = {}
    for part in {r[0] for r in rows}:
        mine, share = [r[1:] for r in rows if r[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[0]]
                left = [r for r in left if f not in r[0]]
                share[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in r[0] for r in mine) - len(gone),
                    sum(r[0] == {f} for r in mine), sum("good" in r[1] for r in gone),
                    sum("toxic" in r[1] for r in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(share[order[step - 1]])
    return sorted((*key, *row) for key, row in out.items())


def test_merge_counts_each_combination():
    rng = random.Random(3)
    for size in (0, 1, 7, 400):
        lists = {k: sorted(rng.sample(range(500), rng.randint(0, size))) for k in range(5)}
        lists[5] = list(range(100, 100 + size))  # a long stretch of its own
        count = {}
        for row in set().union(*lists.values()):
            held = sum(1 << k for k, rows in lists.items() if row in rows)
            count[held] = count.get(held, 0) + 1
        assert dict(merged_sizes(lists)) == count


def test_small_documents(spark):
    rng = random.Random(4)
    words = [f"w{k}" for k in range(900)]
    docs = []
    for i in range(60):
        text = " ".join(rng.choices(words[:rng.choice([40, 900])], k=rng.choice([3, 199, 200, 260])))
        text += rng.choice(["", " & more", "\n" * 5, " LOUD" * 20])
        docs.append((i, text, rng.choice(["a", "a", "b", None])))
    docs += [(100 + i, docs[i][1], "c") for i in range(20)]
    docs += [(200, None, "a"), (201, "", "b"), (201, "", "b"), (None, "", "b"), (None, docs[0][1], "a"),
             (-1, docs[5][1], ""), (203, "ÄÖ   x|" * 70, "only"), (204, "A" * 300_000, "long")]
    labels = [(i, i % 2, i % 3) for i in range(0, 210, 2)] + [(4, 1, 1), (4, 0, None), (None, 1, 1)]
    flags = quality_flags(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, source string, words string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = audit_filters(flags, "ABCDE", ["good", "toxic"])
    assert sorted(map(tuple, found.collect())) == expected(docs, labels)


def test_parts_without_failures_and_empty_tables(spark):
    schema = "part string, A boolean, B boolean, lost boolean, row string"
    rows = [(None, False, None, True, "x"), (None, False, False, True, "x"), ("p", True, None, None, "x")]
    found = audit_filters(spark.createDataFrame(rows, schema), "AB", ["lost"]).collect()
    assert {tuple(r) for r in found} == {
        (None, "AB", 1, 2, 0, 0, 0, 0, 0), (None, "AB", 2, 2, 0, 0, 0, 0, 0),
        (None, "BA", 1, 2, 0, 0, 0, 0, 0), (None, "BA", 2, 2, 0, 0, 0, 0, 0),
        ("p", "AB", 1, 0, 1, 0, 1, 0, 2), ("p", "AB", 2, 0, 0, 0, 0, 0, 0),
        ("p", "BA", 1, 1, 0, 0, 0, 0, 0), ("p", "BA", 2, 0, 1, 0, 1, 0, 2)}
    assert audit_filters(spark.createDataFrame([], schema), "AB").collect() == []


def test_given_tables(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet").select(c).collect() for t, c in (
            ("documents", ["doc_id", "text", "source"]), ("labels", ["doc_id", "quality", "toxic"])))
        assert sorted(map(tuple, filter_interactions(spark, folder).collect())) == expected(docs, labels)
