"""What the invoice lines actually satisfy: closures of the declared left
sides, keys, partial and transitive dependencies, exact and approximate
dependency discovery, inclusions with the change feed, and decompositions
driven by discovered dependencies."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from normsmith.fds import FD, ordered
from normsmith.operators import discovery as disc
from normsmith.operators.column_sets import set_label
from normsmith.operators.decompose import decompose
from normsmith.operators.store import folder_database, store_together
from normsmith.plans.common import RETAIL_SPEC, spec, split_table
from normsmith.sources import tables as src


def attribute_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns each declared left side of the retail spec determines in the
    raw lines, its own columns included."""
    _, fd_spec = spec(spark, base_dir, RETAIL_SPEC)
    lines = src.invoice_lines(spark, base_dir)
    sets = []
    for fd in fd_spec.fds:
        lhs = tuple(ordered(fd.lhs, lines.columns))
        if lhs not in sets:
            sets.append(lhs)
    return disc.attribute_closure(lines, sets)


def candidate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return disc.candidate_keys(src.invoice_lines(spark, base_dir), 3)


def _key_part_dependencies(spark: SparkSession, base_dir: str, sets, key) -> DataFrame:
    """``determinant, dependent`` for each set that is not unique (does not
    determine every column) and each non-key column it determines."""
    lines = src.invoice_lines(spark, base_dir)
    found = disc.closures(lines, sets)
    rows = []
    for i, s in enumerate(sets):
        if found[i] >= set(lines.columns):
            continue
        rows += [(set_label(s), c) for c in lines.columns
                 if c in found[i] and c not in key and c not in s]
    return spark.createDataFrame(rows, disc.PAIR_SCHEMA)


def partial_dependencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-key columns determined by a proper part of the declared key."""
    _, fd_spec = spec(spark, base_dir, RETAIL_SPEC)
    key = list(fd_spec.key)
    parts = [p for n in range(1, len(key)) for p in combinations(key, n)]
    return _key_part_dependencies(spark, base_dir, parts, key)


def transitive_dependencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-key columns determined by another single non-key column."""
    _, fd_spec = spec(spark, base_dir, RETAIL_SPEC)
    key = list(fd_spec.key)
    cols = src.invoice_lines(spark, base_dir).columns
    return _key_part_dependencies(spark, base_dir, [(c,) for c in cols if c not in key], key)


def fd_discovery(spark: SparkSession, base_dir: str) -> DataFrame:
    return disc.fd_discovery(src.invoice_lines(spark, base_dir), 2)


def approximate_fd_discovery(spark: SparkSession, base_dir: str) -> DataFrame:
    return disc.approximate_fd_discovery(src.invoice_lines(spark, base_dir), 0.01)


def inclusion_dependencies(spark: SparkSession, base_dir: str) -> DataFrame:
    return disc.inclusion_dependencies({
        "invoice_lines": src.invoice_lines(spark, base_dir),
        "line_changes": src.line_changes(spark, base_dir),
    })


def discovered_dependencies(split: DataFrame, together: str | None = None) -> list[FD]:
    """Minimal dependencies of any size that hold exactly in ``split``, grouped by left side, smaller left sides first."""
    found = disc.fd_discovery(split, len(split.columns) - 1, together).collect()
    by_lhs: dict[tuple[str, ...], list[str]] = {}
    for r in found:
        by_lhs.setdefault(tuple(r["determinant"].split(",")), []).append(r["dependent"])
    order = sorted(by_lhs, key=lambda l: (len(l), [split.columns.index(c) for c in l]))
    return [FD(l, tuple(ordered(by_lhs[l], split.columns))) for l in order]


def _split_lines(spark: SparkSession, base_dir: str, job: str) -> tuple[DataFrame, str | None]:
    """The country-split lines and the column by which they are stored together, so that most
    candidates are checked and most fragments taken without a shuffle."""
    return store_together(split_table(spark, base_dir, "invoice_lines"), folder_database(job, base_dir), "split_lines")


def bcnf_from_discovered_fds(spark: SparkSession, base_dir: str) -> DataFrame:
    """BCNF fragments of the country-split lines under the dependencies that
    hold in them, tagged by table.
    Because every dependency used holds exactly, the split is lossless."""
    split, together = _split_lines(spark, base_dir, "discovered_bcnf")
    found = discovered_dependencies(split, together)
    return decompose(split, found, "bcnf").tagged()


def normalize_3nf_from_discovered(spark: SparkSession, base_dir: str) -> DataFrame:
    """3NF synthesis from a minimal cover of the dependencies that hold in
    the country-split lines; every found dependency stays inside a fragment."""
    split, together = _split_lines(spark, base_dir, "discovered_3nf")
    found = discovered_dependencies(split, together)
    return decompose(split, found, "3nf").tagged()


# DuckDB statements of the same results over the raw lines, used by the
# tests.  They test every candidate by brute force, one GROUP BY each.
_LINE_COLUMNS = ["invoice_no", "stock_code", "description", "quantity", "invoice_date",
                 "unit_price", "customer_id", "country"]


def _holds(lhs, dep: str) -> str:
    """SQL that is true when ``lhs -> dep`` holds in the raw lines."""
    return (f"NOT EXISTS (SELECT 1 FROM invoice_lines GROUP BY {', '.join(lhs)} "
            f"HAVING count(DISTINCT struct_pack({dep})) > 1)")


def _unique(cols) -> str:
    """SQL that is true when ``cols`` identify the distinct raw rows."""
    return (f"((SELECT count(*) FROM (SELECT DISTINCT {', '.join(cols)} FROM invoice_lines)) = "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines)))")


def _pairs_sql(pairs) -> str:
    rows = [f"SELECT '{','.join(l)}' AS determinant, '{d}' AS dependent WHERE {cond}"
            for l, d, cond in pairs]
    return "\nUNION ALL\n".join(rows)


ATTRIBUTE_CLOSURE_REFERENCE_SQL = _pairs_sql(
    [(l, c, _holds(l, c)) for l in (["stock_code"], ["customer_id"], ["invoice_no"],
                                    ["invoice_no", "stock_code"]) for c in _LINE_COLUMNS])

PARTIAL_DEPENDENCIES_REFERENCE_SQL = _pairs_sql(
    [([p], c, f"NOT {_unique([p])} AND {_holds([p], c)}")
     for p in ("invoice_no", "stock_code") for c in _LINE_COLUMNS
     if c not in ("invoice_no", "stock_code")])

TRANSITIVE_DEPENDENCIES_REFERENCE_SQL = _pairs_sql(
    [([x], a, f"NOT {_unique([x])} AND {_holds([x], a)}")
     for x in _LINE_COLUMNS if x not in ("invoice_no", "stock_code")
     for a in _LINE_COLUMNS if a not in ("invoice_no", "stock_code", x)])

FD_DISCOVERY_REFERENCE_SQL = _pairs_sql(
    [([x], a, _holds([x], a)) for x in _LINE_COLUMNS for a in _LINE_COLUMNS if a != x]
    + [([x, y], a, f"{_holds([x, y], a)} AND NOT {_holds([x], a)} AND NOT {_holds([y], a)}")
       for x, y in combinations(_LINE_COLUMNS, 2) for a in _LINE_COLUMNS if a not in (x, y)])

CANDIDATE_KEYS_REFERENCE_SQL = "WITH u AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{','.join(s)}' AS key_columns, {len(s)} AS key_size, {list(s)} AS members, {_unique(s)} AS ok"
    for n in (1, 2, 3) for s in combinations(_LINE_COLUMNS, n)) + """)
SELECT key_columns, key_size FROM u
WHERE ok AND NOT EXISTS (SELECT 1 FROM u AS v WHERE v.ok AND v.key_size < u.key_size
                                              AND list_has_all(u.members, v.members))
"""

APPROXIMATE_FD_DISCOVERY_REFERENCE_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{x}' AS determinant, '{a}' AS dependent, 1.0 - (SELECT sum(top) FROM (SELECT max(c) AS top "
    f"FROM (SELECT {x}, {a}, count(*) AS c FROM invoice_lines GROUP BY ALL) GROUP BY {x})) "
    f"/ (SELECT count(*) FROM invoice_lines) AS g3"
    for x in _LINE_COLUMNS for a in _LINE_COLUMNS if a != x) + ") WHERE g3 <= 0.01"

_TYPED_COLUMNS = {
    "BIGINT": [("invoice_lines", "invoice_no"), ("invoice_lines", "quantity"),
               ("invoice_lines", "customer_id"), ("line_changes", "change_id"),
               ("line_changes", "invoice_no"), ("line_changes", "quantity")],
    "VARCHAR": [("invoice_lines", "stock_code"), ("invoice_lines", "description"),
                ("invoice_lines", "invoice_date"), ("invoice_lines", "country"),
                ("line_changes", "op"), ("line_changes", "stock_code")],
}

INCLUSION_DEPENDENCIES_REFERENCE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{ta}.{a}' AS dependent, '{tb}.{b}' AS referenced "
    f"WHERE EXISTS (SELECT 1 FROM {ta} WHERE {a} IS NOT NULL) "
    f"AND NOT EXISTS (SELECT {a} FROM {ta} WHERE {a} IS NOT NULL EXCEPT SELECT {b} FROM {tb})"
    for cols in _TYPED_COLUMNS.values() for (ta, a) in cols for (tb, b) in cols if (ta, a) != (tb, b))
