"""Language identification by a mixture of n-gram models.

A document may hold several languages. Every word is taken to come from one of
them, with a likelihood given by the byte trigrams of that language. Expectation
maximisation estimates the share of each language in the document, and a
penalised likelihood decides how many languages the document really has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normsmith.llm.common import once, slices

UNDETERMINED = "und"
CELLS = 1 << 16
# Bytes that are no part of a word: all ASCII characters but letters.
LETTER_BYTES = bytes(b if b >= 128 or 65 <= b <= 90 or 97 <= b <= 122 else 32 for b in range(256))
LETTER = regex.compile(r"\p{L}")
STEP = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed trigrams, one column per language."""

    languages: list[str]
    log_p: np.ndarray


def _letters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all texts in one byte array, and where each text begins."""
    parts = [(" " + (t or "").lower() + " ").encode("utf-8", "replace").translate(LETTER_BYTES)
             for t in texts]
    starts = np.cumsum([0] + [len(p) for p in parts])
    return np.frombuffer(b"".join(parts), dtype=np.uint8), starts


def _trigrams(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions of all word bytes and the cell of the trigram around each."""
    at = np.flatnonzero(letters != 32)
    wide = letters.astype(np.uint32)
    code = (wide[at - 1] << 16) | (wide[at] << 8) | wide[at + 1]
    return at, (code * np.uint32(2654435761)) >> np.uint32(16)


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            total = totals.setdefault(language, np.zeros(CELLS, dtype=np.int64))
            own = batch["text"].filter(pc.equal(batch["lang"], language))
            for part in slices(own, STEP):
                total += np.bincount(_trigrams(_letters(part)[0])[1], minlength=CELLS)
    for language, total in totals.items():
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"lang": [language] * len(cells), "cell": cells,
                                          "n": total[cells]})


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Count the trigrams of every labelled text (columns ``text``, ``lang``).

    Rows without a label or text teach nothing. The driver receives at most
    65,536 counts per language, however large the corpus is.
    """
    counts = (labelled.select("text", "lang").where("lang is not null and text is not null")
              .mapInArrow(_gram_counts, "lang string, cell long, n long")
              .groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((CELLS, len(languages)), 0.5)
    for k, language in enumerate(languages):
        own = counts[counts["lang"] == language]
        table[own["cell"].to_numpy(), k] += own["n"].to_numpy()
    log_p = np.log(table / table.sum(axis=0)) if languages else table
    return LanguageModel(languages, log_p.astype(np.float32))


def _word_likelihoods(letters: np.ndarray, log_p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and its likelihood per language, the best being 1."""
    starts, found, begin = [], [], 0
    while begin < len(letters):
        end = min(begin + STEP, len(letters))
        if end < len(letters):  # never cut a word
            spaces = np.flatnonzero(letters[begin + 1:end] == 32)
            while not len(spaces) and end < len(letters):
                end = min(end + STEP, len(letters))
                spaces = np.flatnonzero(letters[begin + 1:end] == 32)
            end = begin + 2 + int(spaces[-1]) if len(spaces) else len(letters)
        part = letters[begin:end]
        at, cells = _trigrams(np.concatenate([[np.uint8(32)], part, [np.uint8(32)]]))
        if len(at):
            first = np.flatnonzero(np.diff(at, prepend=-1) > 1)
            score = np.add.reduceat(log_p[cells], first, axis=0)
            found.append(np.exp(score - score.max(axis=1, keepdims=True)))
            starts.append(begin + at[first] - 1)
        begin = end
    if not found:
        return np.zeros(0, dtype=np.int64), np.zeros((0, log_p.shape[1]), dtype=np.float32)
    return np.concatenate(starts), np.concatenate(found)


def _maximise(p: np.ndarray, first: np.ndarray, n: np.ndarray, share: np.ndarray,
              rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Language shares after some rounds of expectation maximisation, and the
    log-likelihood they give. Documents are runs of rows of ``p``."""
    for _ in range(rounds):
        part = p * np.repeat(share, n, axis=0)
        part /= part.sum(axis=1, keepdims=True) + 1e-30
        share = np.add.reduceat(part, first, axis=0) / n[:, None]
    mixed = (p * np.repeat(share, n, axis=0)).sum(axis=1)
    return share, np.add.reduceat(np.log(mixed + 1e-30, dtype=np.float64), first)


def _shares(p: np.ndarray, n: np.ndarray, rounds: int) -> np.ndarray:
    """Per document the shares of the language set with the best penalised
    likelihood. Each language beyond the first costs half the logarithm of the
    number of words."""
    k = p.shape[1]
    first = np.concatenate([[0], np.cumsum(n)[:-1]]).astype(np.int64)
    whole, _ = _maximise(p, first, n, np.full((len(n), k), 1 / k, dtype=np.float32), rounds)
    alone = np.add.reduceat(np.log(p + 1e-30, dtype=np.float64), first, axis=0)
    best = np.eye(k, dtype=np.float32)[alone.argmax(axis=1)]
    value = alone.max(axis=1)
    order = np.argsort(-whole, axis=1, kind="stable")
    open_docs = np.arange(len(n))
    for size in range(2, k + 1):  # grow the set while that pays
        keep = np.zeros((len(open_docs), k), dtype=np.float32)
        np.put_along_axis(keep, order[open_docs, :size], 1, axis=1)
        start = whole[open_docs] * keep + 1e-6 * keep
        rows = np.isin(np.repeat(np.arange(len(n)), n), open_docs)
        own = n[open_docs]
        at = np.concatenate([[0], np.cumsum(own)[:-1]]).astype(np.int64)
        share, ll = _maximise(p[rows], at, own, start / start.sum(axis=1, keepdims=True), rounds)
        ll -= 0.5 * (size - 1) * np.log(own + 1)
        better = ll > value[open_docs]
        open_docs = open_docs[better]
        if not len(open_docs):
            break
        best[open_docs], value[open_docs] = share[better], ll[better]
    return best


def _identify(texts: list[str | None], model: LanguageModel,
              rounds: int) -> tuple[np.ndarray, np.ndarray]:
    languages = np.full(len(texts), UNDETERMINED, dtype=object)
    scores = np.zeros(len(texts))
    if not model.languages:
        return languages, scores
    letters, begins = _letters(texts)
    at, p = _word_likelihoods(letters, model.log_p)
    n = np.diff(np.searchsorted(at, begins))
    lettered = np.array([bool(t and LETTER.search(t)) for t in texts], dtype=bool)
    known = np.flatnonzero((n > 0) & lettered)
    if len(known):
        rows = np.repeat((n > 0) & lettered, n)
        share = _shares(p[rows], n[known], rounds)
        languages[known] = np.array(model.languages, dtype=object)[share.argmax(axis=1)]
        scores[known] = np.clip(share.max(axis=1), 0, 1)
    return languages, scores


def language_of(model: LanguageModel, spark, text: Column, rounds: int = 6) -> Column:
    """A struct of ``lang_pred`` and ``score``, the share of that language.

    Reads the whole text. A text that is null or has no letter is ``und`` with
    score 0, and so is every text if the model has learned no language.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        found = [_identify(part, shared.value, rounds) for part in slices(texts, STEP)]
        languages, scores = (np.concatenate([[], *parts]) for parts in zip(([], []), *found))
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()),
                                           pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return once(identify)(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; columns of these names are
    replaced, all other columns and all rows stay as they are."""
    found = docs.withColumn("_language", language_of(model, docs.sparkSession, F.col("text")))
    return found.withColumns({"lang_pred": F.col("_language.lang_pred"),
                              "score": F.col("_language.score")}).drop("_language")
