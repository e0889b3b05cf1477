from collections import Counter, defaultdict

from normsmith.llm.bin_packing import best_fit, pack_documents


def check(rows, packed, capacity, per_source):
    sizes, bins = defaultdict(int), defaultdict(list)
    by_id = {r[0]: r for r in rows}
    for p in packed:
        sizes[p.doc_id] += p.size
        bins[p.shard, p.bin].append(p)
    assert sizes == {r[0]: len((r[1] or "").split()) for r in rows}
    for held in bins.values():
        assert sum(p.size for p in held) == held[0].bin_used <= capacity
        assert sorted(p.position for p in held) == list(range(len(held)))
        texts = [(" ".join(by_id[p.doc_id][1].lower().split()), p.piece) for p in held if p.size]
        assert len(texts) == len(set(texts))
        sources = [by_id[p.doc_id][3] for p in held if by_id[p.doc_id][3] is not None]
        assert all(sources.count(s) <= per_source for s in sources)


def test_small_rows(documents):
    rows = [(k, " ".join(["w%d" % (k % 9)] * (k % 13)), None, None if k % 5 == 0 else f"s{k % 3}")
            for k in range(120)]
    rows += [(200, None, None, "s1"), (201, "", None, None), (202, "v " * 101, None, "s0"),
             (203, "V\n" * 101, None, "s1")]
    packed = pack_documents(documents(rows), capacity=20, per_source=2, shard_rows=50).collect()
    check(rows, packed, 20, 2)
    assert pack_documents(documents([])).collect() == []


def test_rows_without_id_and_repeated_rows(documents):
    rows = [(None, "a b", None, None), (1, "a b", None, "s"), (1, "a b", None, "s")]
    packed = pack_documents(documents(rows)).collect()
    assert sorted(p.size for p in packed) == [2, 2, 2]
    assert len({(p.shard, p.bin) for p in packed}) == 3


def test_copies_of_one_row_spread_over_the_shards(documents):
    rows = [(1, "one text", None, None)] * 600 + [(k, f"text {k}", None, None) for k in range(2, 602)]
    packed = pack_documents(documents(rows), shard_rows=100).collect()
    assert len(packed) == 1200
    assert max(Counter(p.shard for p in packed).values()) < 200
    assert max(Counter(p.shard for p in packed if p.doc_id == 1).values()) < 120


def test_bins_are_full(documents):
    rows = [(k, " ".join(["w"] * (1 + k * 7 % 40) + [str(k)]), None, None) for k in range(1000)]
    bins = {(p.shard, p.bin): p.bin_used for p in pack_documents(documents(rows), capacity=64).collect()}
    assert sum(bins.values()) > 0.97 * 64 * len(bins)


def test_tightest_compatible_bin():
    # After two pieces bin 0 has 4 left and bin 1 has 5.
    assert best_fit([6, 5, 4, 4], [0, 1, 2, 3], [7, 8, 9, 10], 10, 1) == [0, 1, 0, 1]
    assert best_fit([6, 5, 4], [0, 1, 2], [7, 8, 8], 10, 1) == [0, 1, 0]
    assert best_fit([6, 5, 4], [0, 1, 0], [7, 8, 8], 10, 1) == [0, 1, 2]
    assert best_fit([6, 4, 4], [-1, -1, -1], [-1, -1, -1], 10, 9) == [0, 0, 1]
