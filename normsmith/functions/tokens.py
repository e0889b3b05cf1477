"""Splitting multi-valued text cells."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from normsmith.functions.names import quote


def split_tokens(col, sep: str = ",", trim: bool = True) -> Column:
    """The tokens of a cell cut at every ``sep``.

    Empty and repeated tokens stay; with ``trim`` each token loses leading and
    trailing spaces.  A null cell gives a null array, which ``explode_outer``
    turns into one null row.  ``sep`` is literal text, escaped because
    ``split`` takes a regular expression.
    """
    col = F.col(quote(col)) if isinstance(col, str) else col
    parts = F.split(col, re.escape(sep), -1)
    if trim:
        parts = F.transform(parts, lambda t: F.trim(t))
    return parts


def token_count(col, sep: str = ",") -> Column:
    """How many rows a cell becomes after splitting (1 for null)."""
    col = F.col(quote(col)) if isinstance(col, str) else col
    return F.coalesce(F.size(F.split(col, re.escape(sep), -1)), F.lit(1))
