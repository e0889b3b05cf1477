"""Evaluating many column sets in one pass over a table.

Checking several dependencies or candidate keys one query at a time would
scan the table once per set.  Instead each row is emitted once per set and
one aggregation grouped by ``set_id`` and the set's values serves every set
— the same row expansion Spark uses for grouping sets.  Partial (map-side)
aggregation runs right after the expansion, so a key holding a third of all
rows still sends only one row per map task through the shuffle.

Values are usually replaced by a 128-bit fingerprint (``set_fingerprint``),
so an expanded row is a few longs however long its text is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normsmith.fds import ordered
from normsmith.functions.names import quote

SET_ID = "set_id"
# Sets expanded by one generator.  A generator over many sets compiles to a
# method too large for the JVM's just-in-time compiler and runs interpreted,
# several times slower, so larger lists are expanded in chunks and unioned
# (each chunk scans only the columns it needs).
SETS_PER_EXPANSION = 8


def expand(df: DataFrame, n_sets: int, row_for_set, values=()) -> DataFrame:
    """One output row per input row and set: the ``values`` columns and what
    ``row_for_set(i)`` gives as the struct for set ``i``; chunks of ``SETS_PER_EXPANSION`` are unioned."""
    parts = []
    for start in range(0, n_sets, SETS_PER_EXPANSION):
        ids = range(start, min(start + SETS_PER_EXPANSION, n_sets))
        parts.append(df.select(*values, F.inline(F.array(*[row_for_set(i) for i in ids]))))
    return reduce(lambda a, b: a.unionByName(b), parts)


def key_name(col: str) -> str:
    return f"k__{col}"


def tag_column_sets(df: DataFrame, sets, values=()) -> DataFrame:
    """One row per input row and set: ``set_id``, ``k__<c>`` for every column
    of any set (null unless ``c`` is in that row's set) and the ``values``
    columns unchanged."""
    columns = ordered(set().union(*[set(s) for s in sets]), df.columns) if sets else []

    def row_for_set(i: int) -> Column:
        fields = [F.lit(i).alias(SET_ID)]
        for c in columns:
            value = F.col(quote(c)) if c in sets[i] else F.lit(None).cast(df.schema[c].dataType)
            fields.append(value.alias(key_name(c)))
        fields += [F.col(quote(v)).alias(v) for v in values]
        return F.struct(*fields)

    return expand(df, len(sets), row_for_set)


def set_label(columns) -> str:
    return ",".join(columns)


def hashable(df: DataFrame, col: str):
    """A column ready for hashing: floating -0.0 becomes 0.0, as grouping
    treats them as one value."""
    kind = df.schema[col].dataType.typeName()
    return F.col(quote(col)) + F.lit(0.0) if kind in ("double", "float") else F.col(quote(col))


def set_fingerprint(df: DataFrame, cols, salt: int = 0):
    """A 128-bit fingerprint of a row's values on ``cols`` (two salted
    64-bit xxhash values); null flags are hashed too, so a null is a value
    of its own.  Two different value combinations share a fingerprint with
    probability about 2^-128 per pair."""
    values = [hashable(df, c) for c in cols]
    flags = [F.col(quote(c)).isNull() for c in cols]
    return (F.xxhash64(F.lit(salt), *values, *flags),
            F.xxhash64(F.lit(salt + 0x5BD1E995), *flags, *values))


def beside_copies(df: DataFrame) -> DataFrame:
    """The same rows, copies of a row close together, in tasks of bounded size.

    Grouping whole rows where they are read keeps nearly all rows of a file in one
    task's memory. After this step a task groups a bounded number of rows, and a row
    with very many copies is still dealt over several tasks.
    """
    return (df.withColumn("__row", F.xxhash64(*map(quote, df.columns)))
            .hint("rebalance", "__row").drop("__row"))
