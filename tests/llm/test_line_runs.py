from collections import defaultdict

from normsmith.llm.line_runs import LineRuns, drop_repeated_lines

BLANK = " \t\n\x0b\f\r"


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def expected(rows, min_chars=10):
    """Brute force: every line against every smaller id."""
    last = float("inf")
    order = lambda i: last if i is None else i
    first = defaultdict(lambda: (last, None))
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            key = lowered(line.strip(BLANK))
            first[key] = min(first[key], (order(doc_id), doc_id), key=lambda x: x[0])
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(lowered(x.strip(BLANK))) < min_chars
                or first[lowered(x.strip(BLANK))][0] == order(doc_id)]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def actual(docs, **options):
    return sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text or "")
                   for r in drop_repeated_lines(docs, **options).collect()), key=str)


def test_small_rows(documents):
    rows = [(5, "A repeated LINE\nown line of five"), (3, " a repeated line\t\nshort\n\n"),
            (9, "short\na repeated line\na repeated line\r\nnew line of nine\nnew line of nine"),
            (4, None), (6, ""), (7, "\n"), (None, "a repeated line\nline without an id"),
            (None, "line without an id"), (9, "short\nanother text of nine"), (8, "ÄÖÜ äöü ßßß"),
            (10, "äöü äöü ßßß"), (11, "ÄÖÜ äöü ßßß"), (2, "x" * 9), (1, "x" * 9), (12, "long " * 50_000)]
    assert actual(documents(rows)) == expected(rows)
    assert actual(documents(rows), batches=1) == expected(rows)
    assert actual(documents(rows), batches=7, fanout=2) == expected(rows)


def test_given_tables(small_documents, odd_documents):
    for docs in (small_documents, odd_documents):
        rows = [(r.doc_id, r.text) for r in docs.collect()]
        assert actual(docs, batches=6, fanout=2) == expected(rows)


def test_empty_table_and_clashing_columns(documents):
    assert actual(documents([])) == []
    docs = documents([(1, "a line of one"), (2, "a line of one")]).selectExpr(
        "*", "'x' as n_lines", "1 as pos", "5 as _id", "6 as Found", "2 as h1", "3 as drops")
    rows = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    assert (rows[2].n_lines, rows[2].n_dropped, rows[2].text, rows[2].h1) == (1, 1, "", 2)


def test_full_levels_are_compacted(spark, scratch_dir):
    runs = LineRuns(spark, f"{scratch_dir}/runs", fanout=2)
    for k in range(5):
        runs.add(spark.createDataFrame([(k, -k)], "h1 long, h2 long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert sorted(r.h1 for r in runs.hashes().collect()) == [0, 1, 2, 3, 4]
