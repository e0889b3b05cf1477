"""Licences named in documents.

One Aho-Corasick automaton finds notice phrases in the words of a text, another
finds identifier tags in the text itself. The expression after a tag, such as
``(MIT OR Apache-2.0) AND BSD-3-Clause``, is evaluated by a shunting-yard parser:
``AND`` takes the stricter side, ``OR`` the freer one, and ``WITH`` loosens a
licence by its exception.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normsmith.llm.common import once, slices, words_of

STEP = 1 << 20
# Notice phrases and their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Further phrases that point to a licence.
MORE_PHRASES = {
    "bsd license": "bsd", "mozilla public license": "mpl", "lesser general public license": "lgpl",
    "affero general public license": "agpl", "creative commons attribution": "cc-by",
    "all rights reserved": "proprietary", "public domain": "public-domain",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}
TAGS = ("spdx-license-identifier:", "license-expression:")
# How freely text under a licence may be used, by the start of its identifier.
FREEDOM = {"public-domain": 1.0, "cc0": 1.0, "unlicense": 1.0, "0bsd": 1.0, "mit": 0.9, "isc": 0.9,
           "bsd": 0.9, "apache": 0.9, "zlib": 0.9, "cc-by-nc": 0.2, "cc-by-sa": 0.5, "cc-by": 0.8,
           "mpl": 0.6, "epl": 0.6, "lgpl": 0.5, "gpl": 0.3, "agpl": 0.2, "proprietary": 0.0}
UNKNOWN_FREEDOM = 0.4
RANK = {"or": 1, "and": 2, "with": 3}
TOKEN = re.compile(r"\s*(?:(\()|(\))|([A-Za-z0-9][A-Za-z0-9.+:-]*))")
FOUND = pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                   ("last_word", pa.int64()), ("base_labels", pa.list_(pa.string())),
                   ("labels", pa.list_(pa.string())), ("score", pa.float64())])


def freedom(identifier: str) -> float:
    name = identifier.lower()
    starts = [x for x in FREEDOM if name.startswith(x)]
    return FREEDOM[max(starts, key=len)] if starts else UNKNOWN_FREEDOM


def _apply(operator: str, values: list[float]) -> None:
    right, left = values.pop(), values.pop()
    values.append({"and": min, "or": max}[operator](left, right) if operator != "with"
                  else min(1.0, left + 0.2))


def evaluate(text: str) -> tuple[list[str], float | None]:
    """The licences of the expression that ``text`` begins with, and its freedom.

    Reading stops where the expression does: at the end of the line, at a second
    name without an operator, or at an unmatched bracket. An expression that
    breaks off counts up to its last complete part; no licence gives ``None``.
    """
    names: list[str] = []
    values: list[float] = []
    waiting: list[str] = []
    at, want_name = 0, True
    while token := TOKEN.match(text, at):
        opened, closed, word = token.groups()
        operator = word.lower() if word and word.lower() in RANK else None
        if want_name != bool(opened or (word and not operator)):
            break
        if opened:
            waiting.append("(")
        elif closed:
            if "(" not in waiting:
                break
            while (last := waiting.pop()) != "(":
                _apply(last, values)
        elif operator:
            while waiting and waiting[-1] != "(" and RANK[waiting[-1]] >= RANK[operator]:
                _apply(waiting.pop(), values)
            waiting.append(operator)
            want_name = True
        else:
            if not (waiting and waiting[-1] == "with"):
                names.append(word.rstrip(".:-").lower())
            values.append(freedom(word))
            want_name = False
        at = token.end()
    while waiting:
        last = waiting.pop()
        if last != "(" and len(values) > 1 and not want_name:
            _apply(last, values)
        want_name = want_name and last == "("
    return names, values[-1] if values else None


@lru_cache(maxsize=1)
def _automata() -> tuple[ahocorasick.Automaton, ahocorasick.Automaton]:
    notices, tags = ahocorasick.Automaton(), ahocorasick.Automaton()
    for phrase, label in (BASE_PHRASES | MORE_PHRASES).items():
        notices.add_word(f" {phrase} ", (phrase.count(" ") + 1, label, phrase in BASE_PHRASES))
    for tag in TAGS:
        tags.add_word(tag, tag)
    notices.make_automaton()
    tags.make_automaton()
    return notices, tags


def scan(text: str | None) -> dict:
    notices, tags = _automata()
    words = words_of(text)
    joined = f" {b' '.join(words).decode('utf-8')} "
    places, base, labels, values = [], set(), set(), []
    counted, spaces = 0, 0
    for end, (length, label, is_base) in notices.iter(joined):
        spaces += joined.count(" ", counted, end + 1)
        counted = end + 1
        labels.add(label)
        values.append(freedom(label))
        if is_base:
            base.add(label)
            places.append(spaces - 1 - length)
    lowered = text.encode().lower().decode() if text and ":" in text else ""  # A-Z only
    for end, _ in tags.iter(lowered):
        line_end = text.find("\n", end)
        names, value = evaluate(text[end + 1:line_end if line_end >= 0 else len(text)])
        labels.update(names)
        values += [] if value is None else [value]
    return {"n_words": len(words), "n_base": len(places), "first_word": min(places, default=None),
            "last_word": max(places, default=None), "base_labels": sorted(base),
            "labels": sorted(labels), "score": float(min(values, default=1.0))}


def find_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with ``licenses``, a struct of what each whole text names.

    ``n_base``, ``first_word`` and ``last_word`` tell how often and where the base
    phrases stand; ``labels`` also has what other phrases and identifier tags
    name. ``score`` is the freedom of the strictest notice, 1 if there is none.
    Null texts have no words and no licences. A column ``licenses`` is replaced.
    """
    @F.arrow_udf("struct<n_words: long, n_base: long, first_word: long, last_word: long, "
                 "base_labels: array<string>, labels: array<string>, score: double>")
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([scan(t) for part in slices(texts, STEP) for t in part], FOUND)

    return docs.withColumn("licenses", once(search)(F.col("text")))
