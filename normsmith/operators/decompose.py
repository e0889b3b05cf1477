"""Decomposing a flat table into normal-form fragments.

Which columns go together is decided from the declared dependencies alone
(``normsmith.fds``); each fragment is then a distinct projection of the
table.  ``distinct`` treats nulls as equal, so a null is one value of its
own, and it is planned as a partial and a final hash aggregation around one
shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normsmith import fds as fdmath
from normsmith.fds import FD
from normsmith.functions.names import quote
from normsmith.functions.tokens import split_tokens
from normsmith.operators.column_sets import beside_copies, set_fingerprint

FORMS = ("2nf", "3nf", "bcnf")


@dataclass
class Decomposition:
    """Fragments in the order they were made, the remainder or key table
    last, named ``table_1``, ``table_2``, ..."""

    columns: list[str]
    schemas: dict[str, tuple[str, ...]]
    tables: dict[str, DataFrame]
    lost: list[FD] = field(default_factory=list)

    def tagged(self) -> DataFrame:
        return tag_tables(self.tables, self.columns)


def project_distinct(df: DataFrame, cols) -> DataFrame:
    """Distinct rows of ``cols``, nulls equal."""
    return df.select(*map(quote, cols)).distinct()


def drop_dependents(df: DataFrame, cols) -> DataFrame:
    """Remove ``cols`` and the duplicate rows that leaves."""
    return beside_copies(df.drop(*cols)).distinct()


def fragment_schemas(columns, fds, form: str = "bcnf") -> list[tuple[str, ...]]:
    columns = list(columns)
    fds = [fd.nontrivial() for fd in fds]
    fdmath.check_names(fds, columns)
    if form == "bcnf":
        return fdmath.bcnf_schemas(columns, fds)
    if form == "3nf":
        return fdmath.third_nf_schemas(columns, fds)
    if form == "2nf":
        return fdmath.second_nf_schemas(columns, fds)
    raise ValueError(f"form must be one of {FORMS}, not {form!r}")


def fragment(df: DataFrame, cols, split_columns=(), sep: str = ",", trim: bool = True) -> DataFrame:
    """One fragment of ``df`` after its ``split_columns`` are split into rows.

    Splitting only repeats the other columns of a row, and ``distinct``
    removes such repeats, so a fragment without a split column is projected
    from the unsplit rows: it neither reads nor splits those columns.
    """
    cols = list(cols)
    out = df.select(*map(quote, cols))
    for c in cols:
        if c in split_columns:
            out = out.withColumn(c, F.explode_outer(split_tokens(c, sep, trim)))
    return out.distinct()


def decompose(df: DataFrame, fds, form: str = "bcnf", split_columns=(), sep: str = ",",
              trim: bool = True) -> Decomposition:
    """Fragments of ``df`` in ``form`` ('2nf', '3nf' or 'bcnf') under ``fds``.

    ``split_columns`` are multi-valued columns split into one row per token
    first (first normal form).  Unknown column names raise ``ValueError``
    before any job runs.  ``lost`` lists declared dependencies that no
    fragment holds whole (possible in BCNF).
    """
    schemas = fragment_schemas(df.columns, fds, form)
    names = {f"table_{i + 1}": s for i, s in enumerate(schemas)}
    tables = {n: fragment(df, s, split_columns, sep, trim) for n, s in names.items()}
    lost = fdmath.lost_dependencies([fd.nontrivial() for fd in fds], schemas)
    return Decomposition(list(df.columns), names, tables, lost)


def _col(alias: str, name: str):
    return F.col(f"{alias}.`{name}`")


def tag_tables(tables: dict[str, DataFrame], columns) -> DataFrame:
    """All fragment rows in one frame: ``table_name`` then ``columns``, with
    the columns a fragment lacks set to null."""
    parts = [t.select(F.lit(name).alias("table_name"), *map(quote, t.columns)) for name, t in tables.items()]
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return combined.select("table_name", *map(quote, columns))


def rejoin(tables: dict[str, DataFrame], columns) -> DataFrame:
    """Natural join of fragments on their shared columns, nulls equal, in
    ``columns`` order.

    The join starts at the last fragment (the key or remainder table of a
    decomposition) and adds, in order, the first fragment that shares columns
    with what is joined so far.  Joining distinct fragments gives distinct
    rows, so no final de-duplication is needed.  Small fragments are
    broadcast by adaptive execution from their measured size; skewed keys
    are split.  Fragments sharing no column are refused rather than
    cross-joined.
    """
    items = list(tables.items())
    _, joined = items[-1]
    pending = items[:-1]
    while pending:
        have = list(joined.columns)
        idx = next((i for i, (_, t) in enumerate(pending) if set(have) & set(t.columns)), None)
        if idx is None:
            raise ValueError("fragments share no column with the rest; no lossless join exists")
        _, right = pending.pop(idx)
        shared = [c for c in right.columns if c in have]
        extra = [c for c in right.columns if c not in have]
        left, other = joined.alias("l"), right.alias("r")
        cond = reduce(lambda a, b: a & b, [_col("l", c).eqNullSafe(_col("r", c)) for c in shared])
        joined = left.join(other, cond, "inner").select(
            *[_col("l", c) for c in have], *[_col("r", c) for c in extra])
    return joined.select(*[quote(c) for c in columns if c in joined.columns])


def _same(left: str, right: str, columns):
    return reduce(lambda a, b: a & b, [_col(left, c).eqNullSafe(_col(right, c)) for c in columns])


def _weighted_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Natural join of two frames with weights ``__w``, which are multiplied."""
    shared = [c for c in left.columns if c in right.columns and c != "__w"]
    extra = [c for c in right.columns if c not in left.columns]
    return left.alias("l").join(right.alias("r"), _same("l", "r", shared)).select(
        *[_col("l", c) for c in left.columns if c != "__w"], *[_col("r", c) for c in extra],
        (F.col("l.__w") * F.col("r.__w")).cast("decimal(38,0)").alias("__w"))


def _join_size(left: DataFrame, right: DataFrame) -> int:
    """The number of rows that ``_weighted_join`` would give, from counts per shared value."""
    shared = [quote(c) for c in left.columns if c in right.columns and c != "__w"]
    counts = [t.groupBy(*shared).agg(F.count(F.lit(1)).cast("decimal(38,0)").alias("__w")) for t in (left, right)]
    return _weighted_join(*counts).agg(F.sum("__w")).first()[0] or 0


def rejoin_count(tables: dict[str, DataFrame]):
    """Rows of the natural join of the fragments, counted without building it (a column
    holding one value: ``n``), or None when some fragments share no column with the rest.

    A column that no other fragment has is dropped and its rows are counted in a weight.
    A fragment whose remaining columns all lie in another one passes its weights on to it.
    Each step is a grouped aggregation or an equi-join on a fragment's own columns, so the
    work grows with the fragments, not with the (possibly much larger) join. Fragments that refer
    to each other in a circle have no such order: then the two whose join is smallest
    become one, which breaks the circle. Weights are decimals, so large products cannot overflow.
    """
    left = [t.withColumn("__w", F.lit(1).cast("decimal(38,0)")) for t in tables.values()]
    columns = lambda t: set(t.columns) - {"__w"}
    while len(left) > 1:
        for i, t in enumerate(left):
            others = set().union(*[columns(o) for o in left if o is not t])
            shared = [c for c in t.columns if c in others]
            if not shared:
                return None
            if len(shared) < len(columns(t)):
                left[i] = t.groupBy(*map(quote, shared)).agg(F.sum("__w").cast("decimal(38,0)").alias("__w"))
        pair = next(((i, j) for i, t in enumerate(left) for j, o in enumerate(left)
                     if i != j and columns(t) <= columns(o)), None)
        if pair is None:
            pairs = [(i, j) for i, t in enumerate(left) for j, o in enumerate(left[:i]) if columns(t) & columns(o)]
            pair = min(pairs, key=lambda p: _join_size(left[p[0]], left[p[1]]))
        joined = _weighted_join(left[pair[1]], left[pair[0]])
        left = [t for k, t in enumerate(left) if k not in pair] + [joined]
    return left[0].agg(F.coalesce(F.sum("__w"), F.lit(0)).cast("bigint").alias("n"))


def _lacking(source: DataFrame, fragment: DataFrame) -> DataFrame:
    """Distinct values of the fragment's columns that ``source`` has and the fragment lacks, nulls equal."""
    names = [quote(c) for c in fragment.columns]
    both = (source.select(*names, F.lit(False).alias("__stored"))
            .unionByName(fragment.select(*names, F.lit(True).alias("__stored"))))
    return both.groupBy(*names).agg(F.max("__stored").alias("__stored")).where("NOT __stored").drop("__stored")


def _distinct_rows(df: DataFrame):
    """The number of distinct rows, told apart by 128-bit fingerprints, as a column."""
    h1, h2 = set_fingerprint(df, df.columns)
    return df.select(h1.alias("h1"), h2.alias("h2")).distinct().agg(F.count(F.lit(1))).scalar()


def lossless_check(source: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row: ``source_rows, rejoined_rows, missing_rows, spurious_rows``.

    Rows are compared as distinct rows with nulls equal.  A source row is in
    the natural join exactly when each of its projections is in the matching
    fragment.  So each fragment is searched for projections that it lacks; only where
    there are some are the source rows joined with them.  The join of the fragments
    is only counted (``rejoin_count``), never built, because a broken dependency can make it
    many times larger than the source.  Every rejoined row that is not a
    source row is spurious.
    """
    counted = rejoin_count(tables)
    if counted is None:
        raise ValueError("fragments share no column with the rest; no lossless join exists")
    total = kept = _distinct_rows(source)
    present = source
    for frag in tables.values():
        lacking = _lacking(source, frag)
        if not lacking.isEmpty():
            present = present.alias("s").join(lacking.alias("f"), _same("s", "f", frag.columns), "left_anti")
            kept = _distinct_rows(present)
    joined = counted.scalar()
    return source.sparkSession.range(1).select(
        total.alias("source_rows"), joined.alias("rejoined_rows"),
        (total - kept).alias("missing_rows"), (joined - kept).alias("spurious_rows"))
