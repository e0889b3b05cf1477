"""Normalizing the flat retail invoice lines under their declared spec.

The intended dependencies of ``invoice_lines`` are

    stock_code -> description, unit_price
    customer_id -> country
    invoice_no -> invoice_date, customer_id
    invoice_no, stock_code -> quantity

and the data breaks each somewhere.  Multi-valued countries (``'A, B'``) are
split into rows first.  BCNF gives four fragments: products ``table_1``,
customers ``table_2``, invoices ``table_3`` and lines ``table_4``.
"""

from __future__ import annotations

import logging
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normsmith import fds as fdmath
from normsmith.operators import dependencies as deps
from normsmith.operators.decompose import (Decomposition, decompose, drop_dependents,
                                           lossless_check, project_distinct, rejoin, tag_tables)
from normsmith.operators.normalize import normalize
from normsmith.operators.repair import majority_facts
from normsmith.operators.spelling import unify_spellings
from normsmith.operators.store import (export_jdbc, fits_buckets, folder_database, qualified, read_jdbc,
                                       read_tables, store_divided, store_tables, varchar_overflow)
from normsmith.plans.common import RETAIL_SPEC, RETAIL_SPLIT, fragments, spec, split_table
from normsmith.sources import tables as src

log = logging.getLogger("normsmith")

FRAGMENT_NAMES = ("table_1", "table_2", "table_3", "table_4")


def retail_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_table(spark, base_dir, "invoice_lines")


def retail_bcnf(spark: SparkSession, base_dir: str, spec_id: int = RETAIL_SPEC) -> Decomposition:
    return fragments(spark, base_dir, spec_id, "bcnf")


def invoice_buckets(spark: SparkSession, schemas: dict[str, tuple[str, ...]], n: int | None = None) -> dict:
    """Store every fragment holding ``invoice_no`` (the line and invoice
    tables) in the same number of buckets on it, so the largest join of the
    fragments, lines to invoices, reads co-located buckets instead of
    shuffling both sides.  By default there are as many as shuffle partitions."""
    n = n or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return {name: (n, ["invoice_no"]) for name, cols in schemas.items() if "invoice_no" in cols}


def store_retail_fragments(spark: SparkSession, base_dir: str, database: str,
                           spec_id: int = RETAIL_SPEC) -> dict[str, DataFrame]:
    """Decompose and write the BCNF fragments; returns them read back."""
    parts = retail_bcnf(spark, base_dir, spec_id)
    store_tables(parts.tables, database, buckets=invoice_buckets(spark, parts.schemas))
    return read_tables(spark, database, parts.tables.keys())


def normalize_retail_bcnf_job(spark: SparkSession, base_dir: str, database: str | None = None,
                              spec_id: int = RETAIL_SPEC) -> DataFrame:
    """The whole job: check the spec's names (before reading rows), split
    countries, report violated dependencies (the split goes on), store the
    four BCNF fragments replacing earlier versions, and count missing and
    spurious rows of their rejoin.

    Reports are kept as tables ``fd_report`` and ``lossless_report`` of
    ``database``; a rerun after a stop rewrites the same tables.  Returns every
    stored fragment row tagged with ``table_name``.
    """
    database = database or folder_database("retail_bcnf", base_dir)
    _, fd_spec = spec(spark, base_dir, spec_id)
    tagged = normalize(src.invoice_lines(spark, base_dir), fd_spec.fds, fd_spec.key, "bcnf",
                       database=database, split_columns=RETAIL_SPLIT,
                       buckets=lambda schemas: invoice_buckets(spark, schemas), stored=True)
    stored = read_tables(spark, database, retail_bcnf(spark, base_dir, spec_id).schemas)
    store_tables({"lossless_report": lossless_check(retail_split(spark, base_dir), stored)}, database)
    check = spark.table(qualified(database, "lossless_report")).first()
    if check["missing_rows"] or check["spurious_rows"]:
        log.warning("rejoin differs from the split table: %d missing, %d spurious rows",
                    check["missing_rows"], check["spurious_rows"])
    return tagged


def unify_spellings_job(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Unify the spellings of products and countries, then split the lines and store
    the fragments. Returns every stored row, tagged.

    Table ``replaced_spellings`` of ``database`` has what was replaced, and
    ``spelling_report`` the violating groups of each dependency before and after it.
    """
    database = database or folder_database("retail_spellings", base_dir)
    _, fd_spec = spec(spark, base_dir, RETAIL_SPEC)
    lines = retail_split(spark, base_dir)
    texts = ["stock_code", "description", "country"]
    given = {c: f"{c}_given" for c in texts}  # the spelling before, where it is replaced
    unified, replaced = unify_spellings(lines.withColumns({given[c]: F.col(c) for c in texts}), texts)
    unified = unified.withColumns({given[c]: F.nullif(given[c], c) for c in texts})
    # The rows move once, each invoice into one bucket; checks and fragments by invoice then need no
    # shuffle. A check groups a bucket twice in one task, so a bucket has half of a shuffle partition.
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    together = "invoice_no" if fits_buckets(lines, "invoice_no", buckets) else None
    store_tables({"replaced_spellings": replaced, "unified_lines": unified}, database,
                 buckets={"unified_lines": (buckets, [together])} if together else None)
    stored = spark.table(qualified(database, "unified_lines"))
    unified = stored.select(*lines.columns)
    before = deps.validate_fds(stored.select(*[F.coalesce(given[c], c).alias(c) if c in texts else c
                                               for c in lines.columns]), fd_spec.fds, together)
    tagged = normalize(unified, fd_spec.fds, fd_spec.key, "bcnf", database=database, stored=True, together=together,
                       buckets=lambda schemas: invoice_buckets(spark, schemas, buckets if together else None))
    # Normalizing has measured the unified lines; without dependencies there is nothing to measure.
    after = spark.table(qualified(database, "fd_report")) if fd_spec.fds else deps.validate_fds(unified, [])
    before, after = (df.select("fd_no", "determinant", "dependents", F.col("violating_groups").alias(name))
                     for df, name in ((before, "groups_before"), (after, "groups_after")))
    store_tables({"spelling_report": before.join(after, ["fd_no", "determinant", "dependents"])}, database)
    return tagged


# The split lines with one spelling for each value. Cleaned texts are compared in lower case.
UNIFIED_FRAGMENTS_REFERENCE_SQL = """
WITH split AS (SELECT * EXCLUDE (country), trim(tok, ' ') AS country
               FROM invoice_lines, unnest(coalesce(string_split(country, ','), [NULL])) AS u(tok)),
clean AS (SELECT * REPLACE (regexp_replace(trim(stock_code, ' '), ' +', ' ', 'g') AS stock_code,
                            regexp_replace(trim(description, ' '), ' +', ' ', 'g') AS description,
                            regexp_replace(trim(country, ' '), ' +', ' ', 'g') AS country) FROM split),
codes AS (SELECT lower(stock_code) AS k, stock_code AS v FROM clean WHERE stock_code IS NOT NULL GROUP BY stock_code
          QUALIFY row_number() OVER (PARTITION BY k ORDER BY count(*) DESC, v) = 1),
names AS (SELECT lower(description) AS k, description AS v FROM clean WHERE description IS NOT NULL GROUP BY description
          QUALIFY row_number() OVER (PARTITION BY k ORDER BY count(*) DESC, v) = 1),
lands AS (SELECT lower(country) AS k, country AS v FROM clean WHERE country IS NOT NULL GROUP BY country
          QUALIFY row_number() OVER (PARTITION BY k ORDER BY count(*) DESC, v) = 1),
unified AS (SELECT c.* REPLACE (codes.v AS stock_code, names.v AS description, lands.v AS country)
            FROM clean c LEFT JOIN codes ON codes.k = lower(stock_code)
            LEFT JOIN names ON names.k = lower(description) LEFT JOIN lands ON lands.k = lower(country))
SELECT table_name, invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
FROM (SELECT DISTINCT 'table_1' AS table_name, stock_code, description, unit_price FROM unified
      UNION ALL BY NAME SELECT DISTINCT 'table_2' AS table_name, customer_id, country FROM unified
      UNION ALL BY NAME SELECT DISTINCT 'table_3' AS table_name, invoice_no, invoice_date, customer_id FROM unified
      UNION ALL BY NAME SELECT DISTINCT 'table_4' AS table_name, invoice_no, stock_code, quantity FROM unified)
"""

# Invoices and revenue per country over the four fragments: the natural
# join, nulls equal (<=>) where a column can be null; invoice_no is never
# null, so its join is a plain equality that can use the tables' buckets.  A
# price is rounded to cents before multiplying and a country without priced
# rows gets 0.
# Lines are summed per invoice first, since a guest invoice pairs with every country
# of a guest.
REVENUE_BY_COUNTRY_SQL = """
WITH sums AS (
  SELECT t3.customer_id, t4.invoice_no,
         SUM(t4.quantity * CAST(t1.unit_price AS DECIMAL(18,2))) AS revenue
  FROM table_4 t4
  JOIN table_3 t3 ON t4.invoice_no = t3.invoice_no
  JOIN table_1 t1 ON t4.stock_code <=> t1.stock_code
  GROUP BY t3.customer_id, t4.invoice_no)
SELECT t2.country, COUNT(DISTINCT s.invoice_no) AS invoices,
       CAST(COALESCE(SUM(s.revenue), 0) AS DOUBLE) AS revenue
FROM sums s JOIN table_2 t2 ON s.customer_id <=> t2.customer_id
GROUP BY t2.country
"""

# The same answer computed by DuckDB straight from the flat table: split
# countries, distinct fragments, natural join, aggregate.
REVENUE_BY_COUNTRY_REFERENCE_SQL = """
WITH split AS (
  SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
         trim(tok, ' ') AS country
  FROM invoice_lines, unnest(coalesce(string_split(country, ','), [NULL])) AS u(tok)
),
t1 AS (SELECT DISTINCT stock_code, description, unit_price FROM split),
t2 AS (SELECT DISTINCT customer_id, country FROM split),
t3 AS (SELECT DISTINCT invoice_no, invoice_date, customer_id FROM split),
t4 AS (SELECT DISTINCT invoice_no, stock_code, quantity FROM split)
SELECT t2.country, COUNT(DISTINCT t4.invoice_no)::BIGINT AS invoices,
       COALESCE(SUM(t4.quantity * CAST(t1.unit_price AS DECIMAL(18,2))), 0)::DOUBLE AS revenue
FROM t4
JOIN t1 ON t4.stock_code IS NOT DISTINCT FROM t1.stock_code
JOIN t3 ON t4.invoice_no IS NOT DISTINCT FROM t3.invoice_no
JOIN t2 ON t3.customer_id IS NOT DISTINCT FROM t2.customer_id
GROUP BY t2.country
"""


def run_on_fragments(spark: SparkSession, tables: dict[str, DataFrame], text: str) -> DataFrame:
    """Run ``text`` with each fragment visible under its table name.  The names
    stand for views of this call alone, which are gone when it returns: stored
    tables of the same names stay visible to other queries."""
    call = uuid.uuid4().hex
    for name, df in tables.items():
        df.createTempView(f"{name}_{call}")
        text = re.sub(rf"\b{re.escape(name)}\b", f"{name}_{call}", text)
    try:
        return spark.sql(text)
    finally:
        for name in tables:
            spark.catalog.dropTempView(f"{name}_{call}")


def revenue_by_country_from_fragments(spark: SparkSession, base_dir: str,
                                      database: str | None = None) -> DataFrame:
    """Invoices and revenue per country, answered from the stored BCNF
    fragments (written first), never from the flat table."""
    database = database or folder_database("retail_revenue", base_dir)
    stored = store_retail_fragments(spark, base_dir, database)
    return run_on_fragments(spark, stored, REVENUE_BY_COUNTRY_SQL)


def lossless(spark: SparkSession, base_dir: str) -> DataFrame:
    """``source_rows, rejoined_rows, missing_rows, spurious_rows`` of the BCNF
    split of the country-split lines."""
    return lossless_check(retail_split(spark, base_dir), retail_bcnf(spark, base_dir).tables)


def rejoin_flat(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flat lines rebuilt by the natural join of the BCNF fragments;
    broken dependencies pair each variant with each other one."""
    parts = retail_bcnf(spark, base_dir)
    return rejoin(parts.tables, parts.columns)


def normalize_form(spark: SparkSession, base_dir: str, form: str) -> DataFrame:
    """Every fragment row of the ``form`` split, tagged with ``table_name``."""
    return fragments(spark, base_dir, RETAIL_SPEC, form).tagged()


def normalize_2nf(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize_form(spark, base_dir, "2nf")


def normalize_3nf(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize_form(spark, base_dir, "3nf")


def normalize_bcnf(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize_form(spark, base_dir, "bcnf")


def validate_declared_fds(spark: SparkSession, base_dir: str) -> DataFrame:
    _, fd_spec = spec(spark, base_dir, RETAIL_SPEC)
    return deps.validate_fds(retail_split(spark, base_dir), fd_spec.fds)


def fd_g3_error(spark: SparkSession, base_dir: str) -> DataFrame:
    _, fd_spec = spec(spark, base_dir, RETAIL_SPEC)
    return deps.g3_errors(retail_split(spark, base_dir), fd_spec.fds)


CHECK_COLUMNS = ["table_name", "fd_no", "determinant", "dependents", "n_groups",
                 "redundant_rows", "violating_groups"]


def _checked(df: DataFrame, table_name: str, fds, keep) -> DataFrame:
    """Redundancy aggregate of the dependencies numbered in ``keep``, ascending."""
    measured = deps.fd_measures(df, [fds[i - 1] for i in keep])
    number = F.get(F.array(*map(F.lit, keep)).cast("array<int>"), F.col("fd_no") - 1)
    return measured.withColumn("fd_no", number).select(
        F.lit(table_name).alias("table_name"), *CHECK_COLUMNS[1:])


def check_2nf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared dependencies whose left side is a proper part of a candidate
    key and whose right side holds a non-prime column."""
    _, fd_spec = spec(spark, base_dir, RETAIL_SPEC)
    split = retail_split(spark, base_dir)
    fds = [fd.nontrivial() for fd in fd_spec.fds]
    keep = [i + 1 for i, fd in enumerate(fds) if fdmath.is_part_of_key(fd.lhs, split.columns, fds)
            and any(not fdmath.in_some_key([c], split.columns, fds) for c in fd.rhs)]
    return _checked(split, "invoice_lines", fds, keep)


def check_bcnf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared dependencies whose left side is not a superkey."""
    _, fd_spec = spec(spark, base_dir, RETAIL_SPEC)
    split = retail_split(spark, base_dir)
    fds = [fd.nontrivial() for fd in fd_spec.fds]
    keep = [i + 1 for i, fd in enumerate(fds)
            if fd.rhs and not fdmath.is_superkey(fd.lhs, split.columns, fds)]
    return _checked(split, "invoice_lines", fds, keep)


def check_3nf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 2NF fragment, declared dependencies inside it whose left side is
    not a superkey of the fragment and whose right side holds a column in no
    key of the fragment; measured on the fragment's rows."""
    _, fd_spec = spec(spark, base_dir, RETAIL_SPEC)
    fds = [fd.nontrivial() for fd in fd_spec.fds]
    parts = fragments(spark, base_dir, RETAIL_SPEC, "2nf")
    out = None
    for name, cols in parts.schemas.items():
        keep = [i + 1 for i, fd in enumerate(fds)
                if fd.rhs and set(fd.columns()) <= set(cols)
                and not set(cols) <= fdmath.closure(fd.lhs, fds)
                and any(not fdmath.in_some_key([c], cols, fds) for c in fd.rhs)]
        if not keep:
            continue
        part = _checked(parts.tables[name], name, fds, keep)
        out = part if out is None else out.unionByName(part)
    if out is None:
        out = spark.createDataFrame([], "table_name string, fd_no int, determinant string, "
                                        "dependents string, n_groups bigint, redundant_rows bigint, "
                                        "violating_groups bigint")
    return out


def quarantine_fd_violations(spark: SparkSession, base_dir: str,
                             database: str | None = None) -> DataFrame:
    """Tag every split line with the dependencies its determinant groups
    break; clean rows go to table ``clean_lines``, the others to
    ``quarantined_lines``.  Returns all tagged rows read back."""
    database = database or folder_database("retail_quarantine", base_dir)
    _, fd_spec = spec(spark, base_dir, RETAIL_SPEC)
    split = retail_split(spark, base_dir)
    store_tables({"broken_groups": deps.broken_groups(split, fd_spec.fds)}, database)
    tagged = deps.tag_violations(split, fd_spec.fds,
                                 broken=spark.table(qualified(database, "broken_groups")))
    return store_divided(tagged, F.size("violated") == 0, database, "clean_lines", "quarantined_lines")


def repair_fragments_job(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """One table for each declared dependency, with its determinant as a true
    key: of contradicting facts, the one on most lines stays.  The others go to
    tables ``given_up_1``, ``given_up_2``, ... with their numbers of lines."""
    database = database or folder_database("retail_repaired", base_dir)
    _, fd_spec = spec(spark, base_dir, RETAIL_SPEC)
    split = retail_split(spark, base_dir)
    names = []
    for i, fd in enumerate(fd_spec.fds, 1):
        kept, given_up = majority_facts(split, fd)
        store_tables({f"table_{i}": kept, f"given_up_{i}": given_up}, database)
        names.append(f"table_{i}")
    return tag_tables(read_tables(spark, database, names), [*split.columns, "n_kept", "n_given_up"])


def normalization_savings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, columns and cells of the split table (repeats counted) against
    each BCNF fragment (distinct rows)."""
    split = retail_split(spark, base_dir)
    parts = retail_bcnf(spark, base_dir)
    pieces = [split.agg(F.lit("source").alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
                        F.lit(len(split.columns)).alias("n_columns"))]
    for name, df in parts.tables.items():
        pieces.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
                             F.lit(len(df.columns)).alias("n_columns")))
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "n_rows", F.col("n_columns").cast("int"),
                      (F.col("n_rows") * F.col("n_columns")).cast("bigint").alias("n_cells"))


def varchar_overflow_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fragment text values that a store with 255-character columns would
    refuse (``store_tables(..., varchar_length=255)`` fails on them)."""
    return varchar_overflow(retail_bcnf(spark, base_dir).tables, 255)


def export_fragments_jdbc(spark: SparkSession, base_dir: str, url: str,
                          properties: dict[str, str]) -> DataFrame:
    """Write the BCNF fragments to a database over JDBC, recreating each
    table, and return them read back and tagged."""
    parts = retail_bcnf(spark, base_dir)
    export_jdbc(parts.tables, url, properties)
    back = {}
    for name, df in parts.tables.items():
        got = read_jdbc(spark, url, name, properties)
        lower = {c.lower(): c for c in got.columns}
        back[name] = got.select(*[F.col(lower[c.lower()]).cast(df.schema[c].dataType).alias(c)
                                  for c in df.columns])
    return tag_tables(back, parts.columns)


def export_fragments_embedded_db(spark: SparkSession, base_dir: str) -> DataFrame:
    """``export_fragments_jdbc`` into an in-memory Derby database inside
    this process (local mode only; no server or port)."""
    url = "jdbc:derby:memory:normsmith_export;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    return export_fragments_jdbc(spark, base_dir, url, props)


# DuckDB statements of the same results, computed from the flat table with
# hand-written fragment column lists, used by the tests.
_SPLIT_REFERENCE = """
WITH split AS (
  SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
         trim(tok, ' ') AS country
  FROM invoice_lines, unnest(coalesce(string_split(country, ','), [NULL])) AS u(tok))
"""
_TYPES = {"invoice_no": "BIGINT", "stock_code": "VARCHAR", "description": "VARCHAR",
          "quantity": "BIGINT", "invoice_date": "VARCHAR", "unit_price": "DOUBLE",
          "customer_id": "BIGINT", "country": "VARCHAR"}
_ALL = list(_TYPES)


def _tagged_reference(fragments_by_name: dict[str, list[str]]) -> str:
    parts = []
    for name, cols in fragments_by_name.items():
        select = ", ".join(c if c in cols else f"NULL::{_TYPES[c]} AS {c}" for c in _ALL)
        parts.append(f"SELECT '{name}' AS table_name, {select} "
                     f"FROM (SELECT DISTINCT {', '.join(cols)} FROM split)")
    return _SPLIT_REFERENCE + "\nUNION ALL\n".join(parts)


BCNF_FRAGMENTS_REFERENCE_SQL = _tagged_reference({
    "table_1": ["stock_code", "description", "unit_price"],
    "table_2": ["customer_id", "country"],
    "table_3": ["invoice_no", "invoice_date", "customer_id"],
    "table_4": ["invoice_no", "stock_code", "quantity"],
})

SECOND_NF_FRAGMENTS_REFERENCE_SQL = _tagged_reference({
    "table_1": ["stock_code", "description", "unit_price"],
    "table_2": ["invoice_no", "invoice_date", "customer_id", "country"],
    "table_3": ["invoice_no", "stock_code", "quantity"],
})

REJOIN_REFERENCE_SQL = _SPLIT_REFERENCE + """,
t1 AS (SELECT DISTINCT stock_code, description, unit_price FROM split),
t2 AS (SELECT DISTINCT customer_id, country FROM split),
t3 AS (SELECT DISTINCT invoice_no, invoice_date, customer_id FROM split),
t4 AS (SELECT DISTINCT invoice_no, stock_code, quantity FROM split)
SELECT DISTINCT t4.invoice_no, t4.stock_code, t1.description, t4.quantity, t3.invoice_date,
       t1.unit_price, t3.customer_id, t2.country
FROM t4 JOIN t1 ON t4.stock_code IS NOT DISTINCT FROM t1.stock_code
        JOIN t3 ON t4.invoice_no IS NOT DISTINCT FROM t3.invoice_no
        JOIN t2 ON t3.customer_id IS NOT DISTINCT FROM t2.customer_id
"""

LOSSLESS_REFERENCE_SQL = _SPLIT_REFERENCE + """,
t1 AS (SELECT DISTINCT stock_code, description, unit_price FROM split),
t2 AS (SELECT DISTINCT customer_id, country FROM split),
t3 AS (SELECT DISTINCT invoice_no, invoice_date, customer_id FROM split),
t4 AS (SELECT DISTINCT invoice_no, stock_code, quantity FROM split),
back AS (
  SELECT DISTINCT t4.invoice_no, t4.stock_code, t1.description, t4.quantity, t3.invoice_date,
         t1.unit_price, t3.customer_id, t2.country
  FROM t4 JOIN t1 ON t4.stock_code IS NOT DISTINCT FROM t1.stock_code
          JOIN t3 ON t4.invoice_no IS NOT DISTINCT FROM t3.invoice_no
          JOIN t2 ON t3.customer_id IS NOT DISTINCT FROM t2.customer_id)
SELECT (SELECT count(*) FROM (SELECT DISTINCT * FROM split))::BIGINT AS source_rows,
       (SELECT count(*) FROM back)::BIGINT AS rejoined_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM split EXCEPT SELECT * FROM back))::BIGINT AS missing_rows,
       (SELECT count(*) FROM (SELECT * FROM back EXCEPT SELECT DISTINCT * FROM split))::BIGINT AS spurious_rows
"""


def _measure_reference(fd_no: int, lhs: list[str], rhs: list[str], source: str = "split") -> str:
    x, xy, y = ", ".join(lhs), ", ".join(lhs + rhs), ", ".join(rhs)
    groups = f"(SELECT {x}, count(*) AS n, count(DISTINCT struct_pack({y})) AS ny FROM {source} GROUP BY ALL)"
    return f"""
SELECT {fd_no} AS fd_no, '{','.join(lhs)}' AS determinant, '{','.join(rhs)}' AS dependents,
  (SELECT count(*) FROM {groups})::BIGINT AS n_groups,
  ((SELECT count(*) FROM {source}) - (SELECT count(*) FROM (SELECT DISTINCT {xy} FROM {source})))::BIGINT
    AS redundant_rows,
  (SELECT count(*) FROM {groups} WHERE ny > 1)::BIGINT AS violating_groups,
  (SELECT coalesce(sum(n), 0) FROM {groups} WHERE ny > 1)::BIGINT AS violating_rows"""


_SPEC1 = [(1, ["stock_code"], ["description", "unit_price"]),
          (2, ["customer_id"], ["country"]),
          (3, ["invoice_no"], ["invoice_date", "customer_id"]),
          (4, ["invoice_no", "stock_code"], ["quantity"])]

VALIDATE_DECLARED_FDS_REFERENCE_SQL = _SPLIT_REFERENCE + "\nUNION ALL\n".join(
    _measure_reference(n, l, r) for n, l, r in _SPEC1)

G3_REFERENCE_SQL = _SPLIT_REFERENCE + "\nUNION ALL\n".join(f"""
SELECT {n} AS fd_no, (SELECT count(*) FROM split)::BIGINT AS n_rows,
       1.0 - (SELECT sum(top) FROM (SELECT max(c) AS top FROM
               (SELECT {', '.join(l)}, {', '.join(r)}, count(*) AS c FROM split GROUP BY ALL)
               GROUP BY {', '.join(l)})) / (SELECT count(*) FROM split) AS g3"""
    for n, l, r in _SPEC1)

CHECK_2NF_REFERENCE_SQL = _SPLIT_REFERENCE + "\nUNION ALL\n".join(
    "SELECT 'invoice_lines' AS table_name, fd_no, determinant, dependents, n_groups, redundant_rows, "
    f"violating_groups FROM ({_measure_reference(n, l, r)})" for n, l, r in _SPEC1 if n in (1, 3))

CHECK_BCNF_REFERENCE_SQL = _SPLIT_REFERENCE + "\nUNION ALL\n".join(
    "SELECT 'invoice_lines' AS table_name, fd_no, determinant, dependents, n_groups, redundant_rows, "
    f"violating_groups FROM ({_measure_reference(n, l, r)})" for n, l, r in _SPEC1 if n in (1, 2, 3))

CHECK_3NF_REFERENCE_SQL = _SPLIT_REFERENCE + """,
second_nf_invoices AS (SELECT DISTINCT invoice_no, invoice_date, customer_id, country FROM split)
SELECT 'table_2' AS table_name, fd_no, determinant, dependents, n_groups, redundant_rows, violating_groups
FROM (""" + _measure_reference(2, ["customer_id"], ["country"], "second_nf_invoices") + ")"

QUARANTINE_REFERENCE_SQL = _SPLIT_REFERENCE + """,
v1 AS (SELECT stock_code FROM split GROUP BY ALL HAVING count(DISTINCT struct_pack(description, unit_price)) > 1),
v2 AS (SELECT customer_id FROM split GROUP BY ALL HAVING count(DISTINCT struct_pack(country)) > 1),
v3 AS (SELECT invoice_no FROM split GROUP BY ALL HAVING count(DISTINCT struct_pack(invoice_date, customer_id)) > 1),
v4 AS (SELECT invoice_no, stock_code FROM split GROUP BY ALL HAVING count(DISTINCT struct_pack(quantity)) > 1)
SELECT s.*, list_filter([
  CASE WHEN EXISTS (SELECT 1 FROM v1 WHERE v1.stock_code IS NOT DISTINCT FROM s.stock_code) THEN 1 END,
  CASE WHEN EXISTS (SELECT 1 FROM v2 WHERE v2.customer_id IS NOT DISTINCT FROM s.customer_id) THEN 2 END,
  CASE WHEN EXISTS (SELECT 1 FROM v3 WHERE v3.invoice_no IS NOT DISTINCT FROM s.invoice_no) THEN 3 END,
  CASE WHEN EXISTS (SELECT 1 FROM v4 WHERE v4.invoice_no IS NOT DISTINCT FROM s.invoice_no
                                       AND v4.stock_code IS NOT DISTINCT FROM s.stock_code) THEN 4 END],
  lambda x: x IS NOT NULL)::INT[] AS violated
FROM split s
"""

SAVINGS_REFERENCE_SQL = _SPLIT_REFERENCE + """
SELECT 'source' AS table_name, count(*)::BIGINT AS n_rows, 8 AS n_columns, (count(*) * 8)::BIGINT AS n_cells FROM split
UNION ALL SELECT 'table_1', count(*), 3, count(*) * 3 FROM (SELECT DISTINCT stock_code, description, unit_price FROM split)
UNION ALL SELECT 'table_2', count(*), 2, count(*) * 2 FROM (SELECT DISTINCT customer_id, country FROM split)
UNION ALL SELECT 'table_3', count(*), 3, count(*) * 3 FROM (SELECT DISTINCT invoice_no, invoice_date, customer_id FROM split)
UNION ALL SELECT 'table_4', count(*), 3, count(*) * 3 FROM (SELECT DISTINCT invoice_no, stock_code, quantity FROM split)
"""

VARCHAR_OVERFLOW_REFERENCE_SQL = _SPLIT_REFERENCE + """,
v AS (
  SELECT 'table_1' AS table_name, 'stock_code' AS column_name, stock_code AS v FROM split
  UNION ALL SELECT 'table_1', 'description', description FROM split
  UNION ALL SELECT 'table_2', 'country', country FROM split
  UNION ALL SELECT 'table_3', 'invoice_date', invoice_date FROM split
  UNION ALL SELECT 'table_4', 'stock_code', stock_code FROM split)
SELECT table_name, column_name, count(DISTINCT v)::BIGINT AS n_values, max(length(v))::INT AS max_length
FROM v WHERE length(v) > 255 GROUP BY table_name, column_name
"""

STREAM_MONITOR_REFERENCE_SQL = ("SELECT fd_no, violating_groups, violating_rows FROM ("
                                + VALIDATE_DECLARED_FDS_REFERENCE_SQL + ")")


def product_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct ``(stock_code, description, unit_price)`` of the lines: the
    projection a split moves out for ``stock_code -> description,
    unit_price``."""
    return project_distinct(src.invoice_lines(spark, base_dir),
                            ["stock_code", "description", "unit_price"])


def lines_without_product_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines without the columns ``stock_code`` determines, duplicates
    removed: what stays behind after the product projection moves out."""
    return drop_dependents(src.invoice_lines(spark, base_dir), ["description", "unit_price"])


PRODUCT_PROJECTION_REFERENCE_SQL = "SELECT DISTINCT stock_code, description, unit_price FROM invoice_lines"

LINES_WITHOUT_PRODUCT_FACTS_REFERENCE_SQL = """
SELECT DISTINCT invoice_no, stock_code, quantity, invoice_date, customer_id, country FROM invoice_lines
"""


def _majority_reference(n: int, lhs: list[str], rhs: list[str]) -> str:
    x, order = ", ".join(lhs), ", ".join(f"{c} NULLS FIRST" for c in rhs)
    columns = ", ".join(c if c in lhs + rhs else f"NULL::{t} AS {c}" for c, t in _TYPES.items())
    known = " AND ".join(f"{c} IS NOT NULL" for c in lhs)
    return f"""SELECT 'table_{n}' AS table_name, {columns}, c AS n_kept, (total - c)::BIGINT AS n_given_up
FROM (SELECT *, sum(c) OVER (PARTITION BY {x}) AS total,
             row_number() OVER (PARTITION BY {x} ORDER BY c DESC, {order}) AS place
      FROM (SELECT {x}, {', '.join(rhs)}, count(*) AS c FROM split WHERE {known} GROUP BY ALL))
WHERE place = 1"""


REPAIRED_FRAGMENTS_REFERENCE_SQL = _SPLIT_REFERENCE + " UNION ALL ".join([
    _majority_reference(1, ["stock_code"], ["description", "unit_price"]),
    _majority_reference(2, ["customer_id"], ["country"]),
    _majority_reference(3, ["invoice_no"], ["invoice_date", "customer_id"]),
    _majority_reference(4, ["invoice_no", "stock_code"], ["quantity"]),
])
