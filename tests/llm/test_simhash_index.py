import random

import xxhash

from normsmith.llm.simhash_index import connected_labels, fingerprint_links, near_duplicates


def fingerprint(text):
    """Bit by bit, straight from the definition."""
    data = (text or "").encode()
    words = bytes(b + 32 if 65 <= b <= 90 else b for b in data).split()
    if not words:
        return 0
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(rows):
    prints = [fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    ids = lambda g: [i for (i, _), x in zip(rows, group) if x == g and i is not None]
    return sorted(((i, p, min(ids(g), default=None)) for (i, _), p, g in zip(rows, prints, group)),
                  key=str)


def actual(docs):
    return sorted(((r.doc_id, r.print % (1 << 64), r.component_id)
                   for r in near_duplicates(docs).collect()), key=str)


def test_small_rows(documents):
    base = " ".join(f"word{k % 37}x{k}" for k in range(400))
    rows = [(4, base), (2, base.upper()), (7, base + " tail"), (9, base.replace("word3x3", "other")),
            (1, None), (3, ""), (5, " \t\n"), (6, "one"), (8, "ONE"), (10, "one two"),
            (None, base), (None, "only without id"), (11, "a b c a b c a b c"), (11, "other row"),
            (12, "   "), (13, "x " * 200_000)]
    assert actual(documents(rows)) == components(rows)
    assert actual(documents([])) == []


def test_given_tables(small_documents, odd_documents):
    for docs in (small_documents, odd_documents):
        rows = [(r.doc_id, r.text) for r in docs.collect()]
        assert actual(docs) == components(rows)


def test_links_are_complete(spark):
    random.seed(1)
    prints = {random.getrandbits(64) for _ in range(20)} | {0, (1 << 64) - 1}
    for p in list(prints):
        for _ in range(12):
            prints.add(p ^ sum(1 << b for b in random.sample(range(64), random.randint(1, 3))))
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    frame = spark.createDataFrame([(signed(p),) for p in prints], "print long")
    links = [frozenset((r.a, r.b)) for r in fingerprint_links(frame).collect()]
    wanted = {frozenset((signed(a), signed(b))) for a in prints for b in prints
              if a < b and (a ^ b).bit_count() <= 2}
    assert len(links) == len(set(links)) and set(links) == wanted


def test_long_chains_become_one_component(spark):
    nodes = list(range(300))
    random.seed(2)
    random.shuffle(nodes)
    links = list(zip(nodes, nodes[1:])) + [(1000, 1001), (1002, 1001)]
    labels = connected_labels(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, labels)) == [(k, 0) for k in range(300)] + [
        (1000, 1000), (1001, 1000), (1002, 1000)]
