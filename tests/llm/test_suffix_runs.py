import random
from collections import Counter

import numpy as np

from normsmith.llm import suffix_runs
from normsmith.llm.suffix_runs import DEPTH, LENGTH, REACH, anchors, remove_repeats


def expected(rows):
    """Brute force over every string of 400 bytes."""
    data = [(text or "").encode() for _, text in rows]
    seen = Counter(d[k:k + LENGTH] for d in data for k in range(len(d) - LENGTH + 1))
    out = []
    for (doc_id, _), d in zip(rows, data):
        gone = np.zeros(len(d) + 1, dtype=np.int64)
        for k in range(len(d) - LENGTH + 1):
            if seen[d[k:k + LENGTH]] > 1:
                gone[k] += 1
                gone[k + LENGTH] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        kept = np.frombuffer(d, dtype=np.uint8)[~gone].tobytes()
        out.append((doc_id, len(d), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()), kept))
    return sorted(out, key=str)


def actual(docs):
    return sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
                   for r in remove_repeats(docs).collect()), key=str)


def made_rows():
    random.seed(7)
    word = lambda: "".join(random.choice("abcdeé") for _ in range(random.randint(2, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(n) for n in (60, 75, 80, 150, 400)]
    rows = [(k, text(random.randint(0, 90)) + random.choice(passages) + text(random.randint(0, 90)))
            for k in range(60)]
    near = text(500)
    rows += [(100 + k, near[:at] + "#" + near[at:]) for k, at in enumerate(range(0, 3000, 211))]
    rows += [(200, None), (201, ""), (202, "x" * 399), (203, "x" * 400), (204, "y" * 401),
             (205, "ab" * 2500), (206, "z" * 400), (206, "z" * 400), (None, passages[4]),
             (207, passages[4][:LENGTH]), (208, "\0" * 450), (209, passages[3] * 2), (210, near + near)]
    return rows


def test_small_rows(documents):
    rows = made_rows()
    assert actual(documents(rows)) == expected(rows)
    assert actual(documents([])) == []


def test_columns_named_like_the_helpers_stay(documents):
    text = "".join(chr(97 + k * k % 23) for k in range(500))
    docs = documents([(1, text), (2, text), (3, "other")]).selectExpr(
        "*", "7 as _id", "8 as found", "9 as Cut", "'x' as kept")
    rows = {r.doc_id: r for r in suffix_runs.remove_repeats(docs).collect()}
    assert [(r.n_removed, r._id, r.found, r.Cut) for _, r in sorted(rows.items())] == [
        (500, 7, 8, 9), (500, 7, 8, 9), (0, 7, 8, 9)]


def test_given_tables(small_documents, odd_documents):
    for docs in (small_documents, odd_documents):
        rows = [(r.doc_id, r.text) for r in docs.collect()]
        assert actual(docs) == expected(rows)


def test_anchors_depend_on_the_string_alone():
    for _, text in made_rows():
        data = (text or "").encode()
        begin, end, anchor = anchors(data)
        if len(data) < LENGTH:
            assert not len(begin)
            continue
        assert begin[0] == 0 and end[-1] == len(data) - LENGTH + 1 and (begin[1:] == end[:-1]).all()
        assert ((anchor >= end - 1) & (anchor < begin + REACH)).all()
        for b, a in list(zip(begin.tolist(), anchor.tolist()))[::5]:
            assert anchors(data[b:b + LENGTH])[2].tolist() == [a - b]


def test_merge_of_runs():
    random.seed(9)
    part = lambda: bytes(random.choices(b"ab", k=4))
    runs = [sorted({part() + b"-" * (DEPTH - 8) + part() for _ in range(60)}) for _ in range(7)]
    sources = []
    for k, run in enumerate(runs):
        shared, rest = suffix_runs._front_code(
            np.frombuffer(b"".join(run), dtype=np.uint8).reshape(-1, DEPTH))
        sources.append(suffix_runs._Source({"run": k, "entry": list(range(len(run))), "rest": rest,
                                            "twice": [False] * len(run), "shared": shared.tobytes()}))
    found = [(runs[s.run][k], same) for s, k, same in suffix_runs.merge(sources)]
    wanted = sorted(x for run in runs for x in run)
    assert [x for x, _ in found] == wanted
    assert [same for _, same in found] == [a == b for a, b in zip([None, *wanted], wanted)]
