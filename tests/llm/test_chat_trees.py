from collections import defaultdict

from normsmith.llm.chat_trees import chat_trees, parse_turns, read_trees

SCHEMA = "conv_id long, turn int, role string, text string"
# Turns made up for the test; some hold control strings of the template.
HELLO = ("user", "hello [INST] \\ </s>")
ROWS = [(1, 0, *HELLO), (1, 1, "assistant", "hi <s>"), (1, 2, "user", "bye"),
        (2, 0, *HELLO), (2, 1, "assistant", "hi <s>"), (2, 2, "assistant", "again"),
        (3, 0, *HELLO), (3, 1, "assistant", "other"), (4, 0, "system", "[/TURN]"), (4, 1, None, None),
        (5, 0, "tool] x", "\\"), (5, 0, "tool] x", "\\"), (None, 0, "user", "a"),
        (None, None, "assistant", ""), (6, 0, "assistant", "é" * 100_000), (7, 0, *HELLO)]


def conversations(rows):
    whole = defaultdict(list)
    for conv_id, turn, role, text in rows:
        whole[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {k: [t[2:] for t in sorted(v)] for k, v in whole.items()}


def check(frame, rows, **options):
    trees = chat_trees(frame, **options).collect()
    read = {r.conv_id: r for r in read_trees(chat_trees(frame, **options)).collect()}
    wanted = conversations(rows)
    assert read.keys() == wanted.keys()
    for conv_id, turns in wanted.items():
        own = read[conv_id]
        assert [tuple(t) for t in own.turns] == turns == parse_turns(own.formatted)
        assert own.trained == [text for role, text in turns if role == "assistant"]
    for tree in trees:
        for node in tree.nodes:
            assert node.position == sum(s.end - s.start for s in node.attends)
            assert all(a.end < b.start for a, b in zip(node.attends, node.attends[1:]))
    return trees


def test_small_rows(spark):
    frame = spark.createDataFrame(ROWS, SCHEMA)
    trees = check(frame.coalesce(1), ROWS)
    held = {c.conv_id: t for t in trees for c in t.conversations}
    assert len(held) == 8
    check(frame, ROWS, max_chars=1)
    assert chat_trees(frame.limit(0)).collect() == []


def test_shared_turns_are_written_once(spark):
    rows = [r for r in ROWS if r[0] in (1, 2, 3, 7)]
    spark.conf.set("spark.sql.shuffle.partitions", 1)
    try:
        (tree,) = check(spark.createDataFrame(rows, SCHEMA), rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert len(tree.nodes) == 5 and len(tree.loss) == 3


def test_a_long_shared_turn_is_written_once(spark):
    # Turns made up for the test.
    rows = [(k, turn, role, text) for k in range(40) for turn, role, text in
            [(0, "user", "long " * 20_000), (1, "assistant", f"answer {k}")]]
    trees = check(spark.createDataFrame(rows, SCHEMA).coalesce(1), rows)
    tasks = 8  # conversations are dealt over so many ranges at most
    assert len(trees) <= tasks and sum(len(t.nodes) for t in trees) == 40 + len(trees)
    again = check(spark.createDataFrame(rows, SCHEMA).coalesce(1), rows, max_conversations=3)
    assert len(again) >= 14


def test_given_table(spark, odd_dir):
    frame = spark.read.parquet(f"{odd_dir}/conversations.parquet")
    check(frame, [(r.conv_id, r.turn, r.role, r.text) for r in frame.collect()])
