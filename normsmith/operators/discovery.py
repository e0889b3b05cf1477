"""Finding dependencies, keys and inclusions in the rows themselves.

Declared dependencies are promises; these operators report what the data
actually satisfies, with nulls equal to each other and strings compared
exactly.  Found dependencies and keys are facts of the data (often
accidental), so they are suggestions, never inputs to a split unless a user
chooses them.

Each search evaluates many column sets per pass (``column_sets``) and
proceeds level by level, skipping sets a smaller result already decides —
only small per-set flags come back to the driver between levels.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normsmith.fds import ordered
from normsmith.functions.names import quote
from normsmith.operators.column_sets import (SET_ID, expand, hashable, key_name, set_fingerprint,
                                             set_label, tag_column_sets)
from normsmith.operators.differences import differences_within, meeting, smallest, some_groups

PAIR_SCHEMA = "determinant string, dependent string"
# Candidates are first tried on the rows of so many values of the most varied column.
VALUES_TRIED = (2_000, 20_000)
# Of a dependency that fails on all rows, so many groups are looked at more closely.
GROUPS_PER_PAIR = 16


def determined_columns(df: DataFrame, determinants, targets=None) -> DataFrame:
    """``(set_id, dependent)`` for each determinant set X and each target
    column c that X determines: rows equal on X are equal on c, nulls equal."""
    sets = [tuple(ordered(s, df.columns)) for s in determinants]
    targets = list(targets) if targets is not None else list(df.columns)
    sizes = column_sizes(df)
    held = held_columns(df, {s: set(targets) - set(s) for s in sets}, sizes)
    rows = [(i, c) for i, s in enumerate(sets) for c in targets if c in s or c in held[s]]
    return df.sparkSession.createDataFrame(rows, f"{SET_ID} int, dependent string")


def distinct_counts(df: DataFrame, sets) -> DataFrame:
    """``(set_id, n_distinct)``: distinct value combinations of each column
    set, a null counting as a value."""
    sets = [ordered(s, df.columns) for s in sets]
    key_cols = ordered(set().union(*[set(s) for s in sets]), df.columns)
    return (tag_column_sets(df, sets).select(SET_ID, *[key_name(c) for c in key_cols]).distinct()
            .groupBy(SET_ID).agg(F.count(F.lit(1)).alias("n_distinct")))


def set_cardinalities(df: DataFrame, sets) -> dict[tuple[str, ...], int]:
    """Distinct value combinations of each column set (a null is a value),
    in one pass.

    Each row is emitted once per set as ``(set_id, fingerprint)`` — 20 bytes
    whatever the columns hold — and de-duplicated by a partial and a final
    aggregation; only one count per set reaches the driver.  Counts are exact
    unless two combinations collide in 128 bits (odds near 2^-128 per pair).
    """
    sets = [tuple(ordered(s, df.columns)) for s in sets]
    if not sets:
        return {}

    def row_for_set(i: int):
        h1, h2 = set_fingerprint(df, sets[i])
        return F.struct(F.lit(i).alias(SET_ID), h1.alias("h1"), h2.alias("h2"))

    counts = (expand(df, len(sets), row_for_set).distinct()
              .groupBy(SET_ID).agg(F.count(F.lit(1)).alias("n")).collect())
    found = {sets[r[SET_ID]]: r["n"] for r in counts}
    return {s: found.get(s, 0) for s in sets}


def broken_columns(df: DataFrame, sets, sizes: dict[str, int],
                   share: int = 64) -> dict[tuple[str, ...], set[str]]:
    """For each column set, columns that it surely does not determine.

    Looks at all rows of one value in ``share`` of the set's most varied column
    (``sizes`` holds the distinct values of each column), so groups of rows equal on
    the set stay whole. A column with two values in such a group is broken; others may
    still be broken elsewhere. Most wrong candidates fall here at a small part of the
    cost of an exact count.
    """
    cols = df.columns
    sets = [tuple(ordered(s, cols)) for s in sets]
    values = {c: f"v__{i}" for i, c in enumerate(cols)}
    hashes = df.select(*[F.xxhash64(hashable(df, c), F.col(quote(c)).isNull()).alias(v)
                         for c, v in values.items()])
    parts = []
    for c, v in values.items():
        own = [i for i, s in enumerate(sets) if c == max(s, key=sizes.get)]
        if own:
            row = lambda k: F.struct(F.lit(own[k]).alias(SET_ID),
                                     *[F.xxhash64(F.lit(salt), *[values[x] for x in sets[own[k]]])
                                       .alias(f"h{salt}") for salt in (1, 2)])
            parts.append(expand(hashes.where(F.pmod(v, F.lit(share)) == 0), len(own), row,
                                list(values.values())))
    broken = {s: set() for s in sets}
    if parts:
        groups = (reduce(DataFrame.unionByName, parts).groupBy(SET_ID, "h1", "h2")
                  .agg(*[(F.min(v) < F.max(v)).alias(v) for v in values.values()]))
        for r in groups.groupBy(SET_ID).agg(*[F.max(v).alias(v) for v in values.values()]).collect():
            broken[sets[r[SET_ID]]] = {c for c, v in values.items() if r[v]}
    return broken


def column_sizes(df: DataFrame) -> dict[str, int]:
    """The number of distinct values of each column, a null counting as one."""
    return {s[0]: n for s, n in set_cardinalities(df, [(c,) for c in df.columns]).items()}


def not_yet_broken(df: DataFrame, wanted: dict[tuple[str, ...], set[str]],
                   sizes: dict[str, int]) -> dict[tuple[str, ...], set[str]]:
    """``wanted`` without the columns that a part of the row groups already refutes.

    Each part has a fixed number of values of the most varied column, so this costs the
    same however many rows there are; the second one is searched for what the first left."""
    for values in VALUES_TRIED:
        share = max(sizes.values(), default=0) // values
        if share >= 4:  # else a count of all rows costs little more
            broken = broken_columns(df, [s for s, cols in wanted.items() if cols], sizes, share)
            wanted = {s: cols - broken.get(s, set()) for s, cols in wanted.items()}
    return wanted


def broken_groups(df: DataFrame, wanted: dict[tuple[str, ...], set[str]],
                  classes: int = 1, together: str | None = None) -> dict[tuple[tuple[str, ...], str], list[int]]:
    """For each column set and each of its ``wanted`` columns that it does not determine:
    fingerprints of up to ``classes`` groups of rows equal on the set but not in the column.

    All rows are grouped by the 128-bit fingerprint of the set, or where they are if the set has
    the column ``together`` by which they are stored."""
    sets = [s for s, cols in wanted.items() if cols]
    if not sets:
        return {}
    targets = [ordered(wanted[s], df.columns) for s in sets]
    names = [f"v{k}" for k in range(max(map(len, targets)))]

    def row_for_set(i: int):
        h1, h2 = set_fingerprint(df, sets[i])
        values = [F.xxhash64(hashable(df, c), F.col(quote(c)).isNull()) for c in targets[i]]
        values += [F.lit(None).cast("long")] * (len(names) - len(values))
        return F.struct(F.lit(i).alias(SET_ID), h1.alias("h1"), h2.alias("h2"),
                        *[v.alias(n) for v, n in zip(values, names)])

    def groups_in_place(i: int) -> DataFrame:
        keys, (h1, _) = [quote(c) for c in sets[i]], set_fingerprint(df, sets[i])
        values = [F.xxhash64(hashable(df, c), F.col(quote(c)).isNull()).alias(f"__{n}") for c, n in zip(targets[i], names)]
        differs = [(F.min(f"__{n}") < F.max(f"__{n}")).alias(f"__{n}") for _, n in zip(targets[i], names)]
        return (df.select(*keys, *values).groupBy(*keys).agg(*differs)
                .select(F.lit(i).alias(SET_ID), h1.alias("h1"),
                        *[F.when(F.col(f"__{n}") if k < len(differs) else F.lit(False), h1).alias(n)
                          for k, n in enumerate(names)]))

    away = [i for i, s in enumerate(sets) if together not in s]
    groups = [groups_in_place(i) for i in range(len(sets)) if i not in away]
    if away:
        groups.append(expand(df, len(away), lambda k: row_for_set(away[k])).groupBy(SET_ID, "h1", "h2")
                      .agg(*[F.when(F.min(n) < F.max(n), F.col("h1")).alias(n) for n in names]).drop("h2"))
    broken = (reduce(DataFrame.unionByName, groups)
              .groupBy(SET_ID, F.pmod("h1", F.lit(classes))).agg(*[F.min(n).alias(n) for n in names]))
    found: dict[tuple[tuple[str, ...], str], list[int]] = {}
    for r in broken.collect():
        for c, n in zip(targets[r[SET_ID]], names):
            if r[n] is not None:
                found.setdefault((sets[r[SET_ID]], c), []).append(r[n])
    return found


def held_columns(df: DataFrame, wanted: dict[tuple[str, ...], set[str]],
                 sizes: dict[str, int]) -> dict[tuple[str, ...], set[str]]:
    """For each column set (in table order), which of its ``wanted`` columns it determines.
    Whatever ``not_yet_broken`` leaves is checked on all rows."""
    left = not_yet_broken(df, wanted, sizes)
    broken = broken_groups(df, left)
    return {s: {c for c in cols if (s, c) not in broken} for s, cols in left.items()}


def closures(df: DataFrame, sets, targets=None) -> dict[int, set[str]]:
    """For each set (by position), the columns it determines in the rows;
    one small row per found pair reaches the driver."""
    rows = determined_columns(df, sets, targets).collect()
    out: dict[int, set[str]] = {i: set() for i in range(len(sets))}
    for r in rows:
        out[r[SET_ID]].add(r["dependent"])
    return out


def attribute_closure(df: DataFrame, determinants) -> DataFrame:
    """``determinant, dependent`` for every column each determinant set
    determines in the rows, its own columns included."""
    spark = df.sparkSession
    sets = [ordered(s, df.columns) for s in determinants]
    labels = spark.createDataFrame([(i, set_label(s)) for i, s in enumerate(sets)],
                                   f"{SET_ID} int, determinant string")
    found = determined_columns(df, sets)
    return found.join(labels, SET_ID).select("determinant", "dependent")


def candidate_keys(df: DataFrame, max_size: int = 3) -> DataFrame:
    """``key_columns, key_size``: minimal column sets of up to ``max_size``
    columns on which no two distinct rows agree (nulls equal).

    Sizes are searched in turn, skipping supersets of keys found and sets that
    ``broken_columns`` refutes.  A set is a key when its distinct combinations
    number the distinct rows.  Counts come from 128-bit fingerprints
    (``set_cardinalities``), of which no two of 10^15 different combinations are
    likely to agree.
    """
    spark = df.sparkSession
    cols = tuple(df.columns)
    cards = set_cardinalities(df, [cols, *[(c,) for c in cols]])
    n_rows = cards[cols]
    sizes = {c: cards[(c,)] for c in cols}
    keys: list[tuple[str, ...]] = []
    for size in range(1, max_size + 1):
        sets = [s for s in combinations(cols, size) if not any(set(k) <= set(s) for k in keys)]
        broken = broken_columns(df, sets, sizes)
        cards = set_cardinalities(df, [s for s in sets if not broken[s]])
        keys += [s for s, n in cards.items() if n == n_rows]
    return spark.createDataFrame([(set_label(k), len(k)) for k in keys],
                                 "key_columns string, key_size int")


def _possible_determinants(n: int, differences: set[int], max_lhs: int) -> set[tuple[int, int]]:
    """The smallest sets X of columns (as bits) that may determine column A (by number),
    going by the ``differences`` between rows seen so far."""
    found = set()
    for a in range(n):
        others = smallest(d & ~(1 << a) for d in differences if d >> a & 1)
        sets = smallest(x for x in meeting(others, max_lhs) if not x >> a & 1)
        if sets == [0]:  # no two values of A seen: any column may determine it
            sets = [1 << x for x in range(n) if x != a]
        found |= {(x, a) for x in sets}
    return found


def fd_discovery(df: DataFrame, max_lhs: int = 2, together: str | None = None) -> DataFrame:
    """``determinant, dependent``: every minimal dependency ``X -> A`` with
    ``|X| <= max_lhs`` that holds exactly, nulls equal.

    Two rows that are equal on X but not in A refute ``X -> A`` and, by the columns in which
    they differ, many other candidates (``differences``). Such pairs are first looked for in a
    part of the rows. The few candidates left are checked on all rows, and each one
    that fails there gives new pairs. ``together`` names the column by which the rows are
    stored together, if any (see ``store_together``).
    """
    cols = df.columns
    names = lambda x: tuple(c for i, c in enumerate(cols) if x >> i & 1)
    differences: set[int] = set()
    held: set[tuple[int, int]] = set()
    part, tried = some_groups(df), set()
    while left := sorted(_possible_determinants(len(cols), differences, max_lhs) - held):
        if new := [pair for pair in left if pair not in tried]:
            tried |= set(new)
            rows, near = part, lambda i, x: F.lit(True)
        else:
            wanted: dict[tuple[str, ...], set[str]] = {}
            for x, a in left:
                wanted.setdefault(names(x), set()).add(cols[a])
            broken = broken_groups(df, wanted, GROUPS_PER_PAIR, together)
            new = [(x, a) for x, a in left if (names(x), cols[a]) in broken]
            held |= set(left) - set(new)
            groups = [broken[names(x), cols[a]] for x, a in new]
            rows, near = df, lambda i, x: x.isin(groups[i])
        found = differences_within(rows, [list(names(x)) for x, _ in new],
                                   lambda i: F.get("__row", F.lit(new[i][1])), near)
        differences |= {d for seen in found.values() for d in seen}
    found = sorted(((names(x), cols[a]) for x, a in held),
                   key=lambda p: (len(p[0]), [cols.index(c) for c in p[0]], cols.index(p[1])))
    return df.sparkSession.createDataFrame([(set_label(s), c) for s, c in found], PAIR_SCHEMA)


def _pair_losses(df: DataFrame, pairs: list[tuple[str, str]], share: int = 1) -> dict[tuple[str, str], int]:
    """For each pair (X, A), the rows to delete for ``X -> A`` to hold among the rows of
    one X value in ``share``: all but those with the most frequent A of their X."""
    if not pairs:
        return {}

    def row_for_pair(i: int):
        (x1, x2), (a1, a2) = (set_fingerprint(df, [c]) for c in pairs[i])
        row = F.struct(F.lit(i).alias(SET_ID), x1.alias("x1"), x2.alias("x2"), a1.alias("a1"), a2.alias("a2"))
        return row if share == 1 else F.when(F.pmod(x1, F.lit(share)) == 0, row)

    counts = (expand(df, len(pairs), row_for_pair).where(F.col(SET_ID).isNotNull())
              .groupBy(SET_ID, "x1", "x2", "a1", "a2").agg(F.count(F.lit(1)).alias("c")))
    lost = (counts.groupBy(SET_ID, "x1", "x2").agg((F.sum("c") - F.max("c")).alias("lost"))
            .groupBy(SET_ID).agg(F.sum("lost").alias("lost")).collect())
    return dict.fromkeys(pairs, 0) | {pairs[r[SET_ID]]: r["lost"] for r in lost}


def _least_losses(df: DataFrame) -> tuple[int, dict[tuple[str, str], int]]:
    """The number of rows and, for each pair (X, A), rows that must surely go for
    ``X -> A`` to hold: an X value keeps no more rows than the most frequent A value has.

    How many values of a column occur how often reaches the driver; among n rows there are
    fewer than the root of 2n different frequencies."""
    cols = df.columns

    def row_for_column(i: int):
        h1, h2 = set_fingerprint(df, [cols[i]])
        return F.struct(F.lit(i).alias(SET_ID), h1.alias("h1"), h2.alias("h2"))

    often: dict[str, list[tuple[int, int]]] = {c: [] for c in cols}
    for r in (expand(df, len(cols), row_for_column).groupBy(SET_ID, "h1", "h2")
              .agg(F.count(F.lit(1)).alias("c")).groupBy(SET_ID, "c").agg(F.count(F.lit(1)).alias("n")).collect()):
        often[cols[r[SET_ID]]].append((r["c"], r["n"]))
    most = {c: max((k for k, _ in found), default=0) for c, found in often.items()}
    return (sum(k * n for k, n in often[cols[0]]),
            {(x, a): sum(max(k - most[a], 0) * n for k, n in often[x]) for x in cols for a in cols if a != x})


def approximate_fd_discovery(df: DataFrame, max_error: float = 0.01) -> DataFrame:
    """``determinant, dependent, g3`` for single-column dependencies whose g3
    error (share of rows to delete for ``X -> A`` to hold) is at most
    ``max_error``.

    Most pairs are far from it. They are ruled out exactly, by losses that are certain
    from how often single values occur, or that the rows of a part of the X values
    have already. Only the pairs left are counted on all rows.
    """
    n, least = _least_losses(df)
    error = lambda lost: lost / n if n else 0.0
    within = lambda losses: [pair for pair, lost in losses.items() if error(lost) <= max_error]
    left = within(least)
    # Losses in a part of the values can pass the limit only if the part is larger than it.
    share = int(1 / (3 * max_error)) if max_error > 0 else 64
    if share >= 4:
        left = within(_pair_losses(df, left, share))
    losses = _pair_losses(df, left) if n else {}
    return df.sparkSession.createDataFrame([(*pair, error(losses[pair])) for pair in within(losses)],
                                           f"{PAIR_SCHEMA}, g3 double")


def inclusion_dependencies(tables: dict[str, DataFrame]) -> DataFrame:
    """``dependent, referenced`` (as ``table.column``) for column pairs of one
    type where every distinct non-null value of the first occurs in the
    second.

    Values are shuffled by value once: each distinct value gathers the set of
    columns holding it (at most the number of columns, so bounded), emits
    the column pairs it supports, and a pair is an inclusion when it is
    supported by every distinct value of its dependent column.
    """
    spark = next(iter(tables.values())).sparkSession
    by_type: dict[str, list[tuple[str, str]]] = {}
    for tname, df in tables.items():
        for f in df.schema.fields:
            by_type.setdefault(f.dataType.simpleString(), []).append((tname, f.name))
    results = []
    for dtype, members in by_type.items():
        if len(members) < 2:
            continue
        ids = {m: i for i, m in enumerate(members)}
        values = None
        for tname, df in tables.items():
            mine = [m for m in members if m[0] == tname]
            if not mine:
                continue
            part = (df.select(F.inline(F.array(*[
                F.struct(F.lit(ids[m]).alias("cid"), F.col(m[1]).alias("v")) for m in mine])))
                .filter(F.col("v").isNotNull()).distinct())
            values = part if values is None else values.unionByName(part)
        per_column = values.groupBy("cid").agg(F.count(F.lit(1)).alias("n_values"))
        holders = values.groupBy("v").agg(F.collect_set("cid").alias("cids"))
        support = (holders.select(F.explode("cids").alias("a"), "cids")
                   .select("a", F.explode("cids").alias("b")).filter(F.col("a") != F.col("b"))
                   .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_shared")))
        names = spark.createDataFrame([(i, f"{t}.{c}") for (t, c), i in ids.items()],
                                      "cid int, name string")
        found = (support.join(per_column, support["a"] == per_column["cid"])
                 .filter(F.col("n_shared") == F.col("n_values")).select("a", "b"))
        results.append(found.join(names.withColumnRenamed("cid", "a").withColumnRenamed("name", "dependent"), "a")
                       .join(names.withColumnRenamed("cid", "b").withColumnRenamed("name", "referenced"), "b")
                       .select("dependent", "referenced"))
    if not results:
        return spark.createDataFrame([], "dependent string, referenced string")
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out
