"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from normsmith.session import checkpoint_root

# Word bytes of the word-based operators: digits, lower-case letters and every
# byte of a non-ASCII character. Upper-case letters are lowered, the rest of
# ASCII becomes a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes; a null text has none."""
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split() if text else []


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder, so that a lost
    executor costs no recomputation and later steps start from files."""
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint()


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def once(function):
    """A column function that Spark evaluates once for each row, even if later
    filters use its result: it must not be copied into them."""
    return function.asNondeterministic()


def slices(texts: pa.Array, size: int) -> Iterator[list[str | None]]:
    """Consecutive texts in lists of about ``size`` bytes, so that few of them
    are Python objects at a time; a longer text stands alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    begin = 0
    while begin < len(texts):
        held = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, held + size, side="right")))
        yield texts[begin:end].to_pylist()
        begin = end
