import pytest

from normsmith.llm.license_scan import BASE_PHRASES, evaluate, find_licenses, scan
from normsmith.llm.common import words_of


def base_by_definition(text):
    words = [w.decode() for w in words_of(text)]
    found = [(k, label) for phrase, label in BASE_PHRASES.items() for k in range(len(words))
             if words[k:k + phrase.count(" ") + 1] == phrase.split()]
    places = [k for k, _ in found]
    return (len(words), len(found), min(places, default=None), max(places, default=None),
            sorted({label for _, label in found}))


@pytest.mark.parametrize("text, names, value", [
    ("MIT", ["mit"], 0.9), ("MIT OR GPL-3.0-only", ["mit", "gpl-3.0-only"], 0.9),
    ("MIT AND GPL-3.0-only", ["mit", "gpl-3.0-only"], 0.3),
    ("GPL-2.0 WITH Classpath-exception-2.0", ["gpl-2.0"], 0.5),
    ("MIT AND (GPL-2.0 OR MPL-2.0)", ["mit", "gpl-2.0", "mpl-2.0"], 0.6),
    ("GPL-2.0 OR MIT AND MPL-2.0", ["gpl-2.0", "mit", "mpl-2.0"], 0.6),
    ("MIT OR", ["mit"], 0.9), ("(MIT OR", ["mit"], 0.9), ("MIT) OR GPL", ["mit"], 0.9),
    ("MIT is fine", ["mit"], 0.9), ("GPL-2.0 OR MIT AND", ["gpl-2.0", "mit"], 0.9),
    ("", [], None), ("()", [], None), ("AND MIT", [], None)])
def test_expressions(text, names, value):
    assert evaluate(text) == (names, value if value is None else pytest.approx(value))


def test_notices_and_tags():
    found = scan("É SPDX-License-Identifier: (Apache-2.0 OR MIT)\nThe MIT, License; lesser general public license")
    assert found["labels"] == ["apache-2.0", "gpl", "lgpl", "mit"]
    assert (found["n_base"], found["base_labels"], found["score"]) == (2, ["gpl", "mit"], 0.3)
    assert scan("mit license mit license")["n_base"] == 2
    assert scan(None) == scan("") == {"n_words": 0, "n_base": 0, "first_word": None, "last_word": None,
                                      "base_labels": [], "labels": [], "score": 1.0}


def test_given_tables(documents, small_documents, odd_documents):
    made = documents([(None, "mit license"), (1, None), (1, "MIT license " * 50_000)])
    for docs in (small_documents, odd_documents, made):
        rows = find_licenses(docs).collect()
        assert len(rows) == docs.count()
        for r in rows:
            found = r.licenses
            assert (found.n_words, found.n_base, found.first_word, found.last_word,
                    found.base_labels) == base_by_definition(r.text)
            assert set(found.base_labels) <= set(found.labels) and 0 <= found.score <= 1
    assert find_licenses(documents([])).collect() == []
