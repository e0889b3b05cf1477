"""Conversations as prefix trees for training.

Conversations that begin with the same turns share them: a tree holds each shared
turn once. Its turns are written depth-first into one text. Every turn has the
position at which it stands in its conversation, and the intervals of the text
that it may attend to, which are its ancestors; so each conversation trains as if
it stood alone. Positions and intervals count characters, and turns begin and end
at fixed marks, so a tokenizer can be applied turn by turn.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
NODE = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("position", pa.int64()),
                  ("attends", pa.list_(SPAN))])
TREE = pa.schema([("text", pa.string()), ("nodes", pa.list_(NODE)), ("loss", pa.list_(SPAN)),
                  ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()),
                                                        ("node", pa.int64())])))])
SPANS = "array<struct<start: long, end: long>>"
TREE_COLUMNS = (f"text string, nodes array<struct<start: long, end: long, position: long, "
                f"attends: {SPANS}>>, loss {SPANS}, "
                "conversations array<struct<conv_id: long, node: long>>")
# Characters that begin a mark or an escape; inside texts a backslash precedes them.
ESCAPED = re.compile(r"[\\\[\]<]")
UNESCAPED = re.compile(r"\\(.)", re.DOTALL)
PLAIN = r"((?:[^\\\[\]<]++|\\.)*)"
TURN = re.compile(rf"\[INST\]{PLAIN}\[/INST\]|<s>{PLAIN}</s>|\[TURN {PLAIN}\]{PLAIN}\[/TURN\]",
                  re.DOTALL)


def escape(text: str) -> str:
    return ESCAPED.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return UNESCAPED.sub(r"\1", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A marked turn, and where the text lies in it."""
    before, after = {"user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}.get(
        role, (f"[TURN {escape(role)}]", "[/TURN]"))
    body = escape(text)
    return before + body + after, len(before), len(before) + len(body)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    return [("user", unescape(m[1])) if m[1] is not None else
            ("assistant", unescape(m[2])) if m[2] is not None else
            (unescape(m[3]), unescape(m[4])) for m in TURN.finditer(formatted)]


class _Tree:
    def __init__(self):
        self.parts: list[str] = []
        self.size = 0
        self.nodes: list[dict] = []
        self.loss: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []  # turns and nodes of the last one

    def shared(self, turns: list[tuple[str, str]]) -> int:
        """How many turns the tree's last conversation begins with as well."""
        n = 0
        while n < min(len(turns), len(self.path)) and self.path[n][0] == turns[n]:
            n += 1
        return n

    def is_full(self, shared: int, max_chars: int, max_conversations: int) -> bool:
        """Whether to begin anew before a conversation that shares so many turns. They would
        be written again, so the tree must hold at least as much besides them."""
        last = self.nodes[self.path[shared - 1][1]]
        begun = last["position"] + last["end"] - last["start"]
        return (self.size - begun >= max(max_chars, begun)
                or len(self.conversations) >= max_conversations)

    def add(self, conv_id: int | None, turns: list[tuple[str, str]], shared: int) -> None:
        del self.path[shared:]
        for turn in turns[shared:]:
            written, start, end = format_turn(*turn)
            node = {"start": self.size, "end": self.size + len(written), "position": 0, "attends": []}
            if self.path:
                parent = self.nodes[self.path[-1][1]]
                seen = parent["attends"]
                node["position"] = parent["position"] + parent["end"] - parent["start"]
                if seen and seen[-1]["end"] == parent["start"]:
                    node["attends"] = [*seen[:-1], {"start": seen[-1]["start"], "end": parent["end"]}]
                else:
                    node["attends"] = [*seen, {"start": parent["start"], "end": parent["end"]}]
            if turn[0] == "assistant":
                self.loss.append({"start": self.size + start, "end": self.size + end})
            self.path.append((turn, len(self.nodes)))
            self.nodes.append(node)
            self.parts.append(written)
            self.size += len(written)
        self.conversations.append({"conv_id": conv_id, "node": self.path[-1][1]})

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{
            "text": "".join(self.parts), "nodes": self.nodes, "loss": self.loss,
            "conversations": self.conversations}], TREE)


def _grow(max_chars: int, max_conversations: int):
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = _Tree()
        for batch in batches:
            for conv_id, turns in zip(batch["conv_id"], batch["turns"]):
                turns = [(t["role"], t["text"]) for t in turns.as_py()]
                shared = tree.shared(turns)
                if tree.path and (not shared or tree.is_full(shared, max_chars, max_conversations)):
                    yield tree.batch()
                    tree, shared = _Tree(), 0
                tree.add(conv_id.as_py(), turns, shared)
        if tree.path:
            yield tree.batch()

    return grow


def chat_trees(conversations: DataFrame, max_chars: int = 1 << 16,
               max_conversations: int = 1 << 16) -> DataFrame:
    """One row per tree: ``text``, ``nodes`` (turns), ``loss`` (spans of assistant
    texts) and ``conversations`` with the node at which each ends.

    Turns are ordered by ``turn``, then role and text, nulls first; rows that
    repeat are turns that repeat. A null role or text is empty, rows without
    ``conv_id`` form one conversation. Conversations are sorted by their turns, so
    those with a common beginning lie together. A tree is closed once it holds
    ``max_chars`` characters, and no fewer than the next conversation shares with it,
    besides these shared turns, or ``max_conversations``; the next tree begins with the
    shared turns again. So at most half of what is written is written again.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    whole = (conversations.select("conv_id", F.struct("turn", text("role"), text("text")).alias("t"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
             .withColumn("order", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))))
    keys = [F.slice("order", 1, 8), "conv_id"]
    return (whole.repartitionByRange(*keys).sortWithinPartitions("order", "conv_id")
            .select("conv_id", "turns").mapInArrow(_grow(max_chars, max_conversations), TREE_COLUMNS))


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tree in (row.as_py() for row in batch.to_struct_array()):
            text, found, held = tree["text"], [], 0
            starts = [x["start"] for x in tree["loss"]]
            for conversation in tree["conversations"]:
                node = tree["nodes"][conversation["node"]]
                spans = [*node["attends"], {"start": node["start"], "end": node["end"]}]
                trained = [unescape(text[x["start"]:x["end"]]) for s in spans for x in
                           tree["loss"][bisect_left(starts, s["start"]):bisect_left(starts, s["end"])]]
                found.append({"conv_id": conversation["conv_id"], "trained": trained,
                              "formatted": "".join(text[s["start"]:s["end"]] for s in spans)})
                found[-1]["turns"] = [{"role": r, "text": t}
                                      for r, t in parse_turns(found[-1]["formatted"])]
                held += len(found[-1]["formatted"])
                if held >= READ_CHARS:  # a shared turn is repeated for every conversation
                    yield pa.RecordBatch.from_pylist(found, READ)
                    found, held = [], 0
            yield pa.RecordBatch.from_pylist(found, READ)


READ_CHARS = 1 << 22
READ = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()),
                  ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                  ("trained", pa.list_(pa.string()))])


def read_trees(trees: DataFrame) -> DataFrame:
    """The conversations of the trees, read back from text and intervals alone:
    ``conv_id``, ``formatted``, ``turns`` and ``trained``, the texts under the loss
    mask."""
    return trees.mapInArrow(_read_back, "conv_id long, formatted string, "
                            "turns array<struct<role: string, text: string>>, trained array<string>")
