"""Applying the line change feed to the stored line fragment.

The line table (``table_4``) holds distinct ``(invoice_no, stock_code,
quantity)`` rows; a change addresses a line by ``(invoice_no, stock_code)``.
Ops are trimmed and upper-cased; INSERT/UPDATE need a quantity.  A job changes
the line table of the ``database`` that its caller names, as earlier jobs left
it.  Without such a table it starts from the flat lines.  It returns the
table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normsmith.operators import mutate
from normsmith.operators.decompose import tag_tables
from normsmith.operators.parts import affected_rows, replace_parts, store_in_parts
from normsmith.operators.store import folder_database, qualified, read_tables, store_tables
from normsmith.plans.fragment_sql import sql_statement
from normsmith.plans.retail import retail_bcnf
from normsmith.session import new_checkpoint_location
from normsmith.sources import tables as src

LINE_COLUMNS = ("invoice_no", "stock_code", "quantity")


def line_fragment(spark: SparkSession, base_dir: str) -> DataFrame:
    return src.invoice_lines(spark, base_dir).select(*LINE_COLUMNS).distinct()


def _line_table(spark: SparkSession, base_dir: str, database: str | None, job: str) -> str:
    """The table to change: that of ``database``, or a new one."""
    if database and spark.catalog.tableExists(qualified(database, "table_4")):
        return f"{database}.table_4"
    database = database or folder_database(job, base_dir)
    store_in_parts(line_fragment(spark, base_dir), f"{database}.table_4", mutate.ADDRESS)
    for earlier in ("table_4__applied", "rejected_changes"):
        spark.sql(f"DROP TABLE IF EXISTS {qualified(database, earlier)}")
    return f"{database}.table_4"


def _read(spark: SparkSession, table: str) -> DataFrame:
    database, name = table.split(".", 1)
    return spark.table(qualified(database, name))


def insert_lines(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Append the rows valid INSERT changes add (only those not stored yet)."""
    table = _line_table(spark, base_dir, database, "lines_insert")
    mutate.insert_rows(spark, table, mutate.inserted_lines(src.line_changes(spark, base_dir)))
    return _read(spark, table)


def update_line_quantities(spark: SparkSession, base_dir: str,
                           database: str | None = None) -> DataFrame:
    """Stored lines with UPDATEs take the quantity of their last UPDATE."""
    table = _line_table(spark, base_dir, database, "lines_update")
    changes = src.line_changes(spark, base_dir)
    rows, parts = affected_rows(spark, table, changes)
    replace_parts(spark, table, parts, mutate.updated_lines(rows, changes))
    return _read(spark, table)


def delete_lines(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Stored lines whose address has any DELETE are removed."""
    table = _line_table(spark, base_dir, database, "lines_delete")
    changes = src.line_changes(spark, base_dir)
    rows, parts = affected_rows(spark, table, changes)
    replace_parts(spark, table, parts, mutate.remaining_lines(rows, changes))
    return _read(spark, table)


def apply_line_changes(spark: SparkSession, base_dir: str,
                       database: str | None = None) -> DataFrame:
    """Upsert the whole feed, last valid change per line winning; each change
    counts once (see ``mutate.apply_change_batch``)."""
    table = _line_table(spark, base_dir, database, "lines_upsert")
    mutate.apply_change_batch(spark, table, src.line_changes(spark, base_dir))
    return _read(spark, table)


def apply_monthly_change_batches(spark: SparkSession, base_dir: str,
                                 database: str | None = None) -> DataFrame:
    """Apply the feed month by month (UTC), each batch to the table that the last
    one left.  Per month with any change: ``month`` ('yyyy-MM'), the rows it
    added and removed, and the rows of the table after it."""
    table = _line_table(spark, base_dir, database, "lines_monthly")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("changed_at") / 86400).cast("int"))
    feed = new_checkpoint_location(spark, "changes_by_month")
    (src.line_changes(spark, base_dir).withColumn("month", F.date_format(day, "yyyy-MM"))
     .write.partitionBy("month").parquet(feed))
    changes = spark.read.schema("change_id long, changed_at timestamp, op string, invoice_no long, "
                                "stock_code string, quantity long, month string").parquet(feed)
    effects = []
    for row in changes.select("month").distinct().orderBy("month").collect():
        batch = changes.where(F.col("month") == row["month"]).drop("month")
        effects.append({"month": row["month"], **mutate.apply_change_batch(spark, table, batch)})
    return spark.createDataFrame(effects, "month string, n_added long, n_removed long, n_rows long")


# A user's corrections of the stored fragments. Table ``deciding_changes`` has the last valid
# change of every line.
CORRECTIONS = [
    "UPDATE table_1 SET unit_price = 0 WHERE unit_price IS NULL",
    "DELETE FROM table_2 WHERE country NOT IN ('Netherlands', 'Norway')",
    """MERGE INTO table_4 USING deciding_changes c
       ON table_4.invoice_no = c.invoice_no AND table_4.stock_code = c.stock_code
       WHEN MATCHED AND c.op = 'DELETE' THEN DELETE
       WHEN MATCHED THEN UPDATE SET quantity = c.quantity
       WHEN NOT MATCHED AND c.op <> 'DELETE' THEN
         INSERT (invoice_no, stock_code, quantity) VALUES (c.invoice_no, c.stock_code, c.quantity)""",
]


def sql_changes_job(spark: SparkSession, base_dir: str, statements=tuple(CORRECTIONS),
                    database: str | None = None) -> DataFrame:
    """Store the fragments of the flat lines, carry out the UPDATE, DELETE and MERGE
    statements that a user types, each stored before the next, and return all rows of
    the fragments, tagged. The fragments of a ``database`` that the caller names are
    changed as they are. A faulty statement raises its error and changes nothing."""
    fragments = retail_bcnf(spark, base_dir)
    if not (database and all(spark.catalog.tableExists(qualified(database, t)) for t in fragments.tables)):
        database = database or folder_database("retail_sql_changes", base_dir)
        store_tables({t: df for t, df in fragments.tables.items() if t != "table_4"}, database)
        store_in_parts(fragments.tables["table_4"], f"{database}.table_4", mutate.ADDRESS)
    valid = mutate.clean_changes(src.line_changes(spark, base_dir)).where("reason IS NULL")
    store_tables({"deciding_changes": mutate.last_change_per_address(valid)}, database)
    for text in statements:
        sql_statement(spark, text, database)
    return tag_tables(read_tables(spark, database, fragments.tables), fragments.columns)


def orphan_references(spark: SparkSession, base_dir: str,
                      database: str | None = None) -> DataFrame:
    """Lines after the changes whose product or invoice the flat table never
    had: ``missing`` is 'product', 'invoice' or 'both'."""
    lines = apply_line_changes(spark, base_dir, database)
    flat = src.invoice_lines(spark, base_dir)
    products = flat.select(F.col("stock_code").alias("p_code")).distinct().withColumn("p_hit", F.lit(True))
    invoices = flat.select(F.col("invoice_no").alias("i_no")).distinct().withColumn("i_hit", F.lit(True))
    tagged = (lines.join(products, lines["stock_code"] == products["p_code"], "left")
              .join(invoices, lines["invoice_no"] == invoices["i_no"], "left"))
    no_p, no_i = F.col("p_hit").isNull(), F.col("i_hit").isNull()
    missing = (F.when(no_p & no_i, "both").when(no_p, "product").when(no_i, "invoice"))
    return (tagged.select(*LINE_COLUMNS, missing.alias("missing"))
            .filter(F.col("missing").isNotNull()))


_CLEAN_CHANGES = """
WITH base AS (SELECT DISTINCT invoice_no, stock_code, quantity FROM invoice_lines),
ch AS (SELECT DISTINCT change_id, changed_at, upper(trim(op)) AS op, invoice_no, stock_code, quantity
       FROM line_changes),
valid AS (SELECT * FROM ch WHERE (op IN ('INSERT', 'UPDATE') AND quantity IS NOT NULL) OR op = 'DELETE')
"""

INSERT_LINES_REFERENCE_SQL = _CLEAN_CHANGES + """
SELECT * FROM base UNION
SELECT invoice_no, stock_code, quantity FROM valid WHERE op = 'INSERT'
"""

UPDATE_LINE_QUANTITIES_REFERENCE_SQL = _CLEAN_CHANGES + """,
last AS (SELECT invoice_no, stock_code, arg_max(quantity, (changed_at, change_id)) AS q
         FROM valid WHERE op = 'UPDATE' GROUP BY invoice_no, stock_code)
SELECT DISTINCT b.invoice_no, b.stock_code, coalesce(l.q, b.quantity) AS quantity
FROM base b LEFT JOIN last l ON b.invoice_no = l.invoice_no AND b.stock_code = l.stock_code
"""

DELETE_LINES_REFERENCE_SQL = _CLEAN_CHANGES + """
SELECT * FROM base b WHERE NOT EXISTS (
  SELECT 1 FROM ch WHERE ch.op = 'DELETE' AND ch.invoice_no = b.invoice_no AND ch.stock_code = b.stock_code)
"""

APPLY_LINE_CHANGES_REFERENCE_SQL = _CLEAN_CHANGES + """,
last AS (SELECT invoice_no, stock_code, arg_max(op, (changed_at, change_id)) AS op,
                arg_max(quantity, (changed_at, change_id)) AS q
         FROM valid GROUP BY invoice_no, stock_code)
SELECT * FROM base b WHERE NOT EXISTS (
  SELECT 1 FROM last l WHERE l.invoice_no = b.invoice_no AND l.stock_code = b.stock_code)
UNION
SELECT invoice_no, stock_code, q FROM last WHERE op <> 'DELETE'
"""

ORPHAN_REFERENCES_REFERENCE_SQL = _CLEAN_CHANGES + """,
last AS (SELECT invoice_no, stock_code, arg_max(op, (changed_at, change_id)) AS op,
                arg_max(quantity, (changed_at, change_id)) AS q
         FROM valid GROUP BY invoice_no, stock_code),
lines AS (
  SELECT * FROM base b WHERE NOT EXISTS (
    SELECT 1 FROM last l WHERE l.invoice_no = b.invoice_no AND l.stock_code = b.stock_code)
  UNION
  SELECT invoice_no, stock_code, q FROM last WHERE op <> 'DELETE')
SELECT l.invoice_no, l.stock_code, l.quantity,
       CASE WHEN p.s IS NULL AND i.n IS NULL THEN 'both' WHEN p.s IS NULL THEN 'product'
            ELSE 'invoice' END AS missing
FROM lines l
LEFT JOIN (SELECT DISTINCT stock_code AS s FROM invoice_lines) p ON l.stock_code = p.s
LEFT JOIN (SELECT DISTINCT invoice_no AS n FROM invoice_lines) i ON l.invoice_no = i.n
WHERE p.s IS NULL OR i.n IS NULL
"""

MONTHLY_BATCHES_REFERENCE_SQL = _CLEAN_CHANGES + """,
months AS (SELECT DISTINCT date_trunc('month', changed_at AT TIME ZONE 'UTC') AS m FROM line_changes),
upto AS (SELECT m, invoice_no, stock_code, arg_max(op, (changed_at, change_id)) AS op,
                arg_max(quantity, (changed_at, change_id)) AS q
         FROM months JOIN valid ON date_trunc('month', changed_at AT TIME ZONE 'UTC') <= m
         GROUP BY m, invoice_no, stock_code),
tables AS (
  SELECT m, b.* FROM months, base b WHERE NOT EXISTS (
    SELECT 1 FROM upto u WHERE u.m = months.m AND u.invoice_no = b.invoice_no AND u.stock_code = b.stock_code)
  UNION SELECT m, invoice_no, stock_code, q FROM upto WHERE op <> 'DELETE'
  UNION SELECT (SELECT min(m) FROM months) - INTERVAL 1 MONTH, * FROM base),
steps AS (SELECT m, lag(m, 1, (SELECT min(m) FROM months) - INTERVAL 1 MONTH) OVER (ORDER BY m) AS before FROM months)
SELECT strftime(s.m, '%Y-%m') AS month,
       (SELECT count(*) FROM tables t WHERE t.m = s.m AND NOT EXISTS (
          SELECT 1 FROM tables o WHERE o.m = s.before AND o.invoice_no = t.invoice_no
             AND o.stock_code = t.stock_code AND o.quantity IS NOT DISTINCT FROM t.quantity)) AS n_added,
       (SELECT count(*) FROM tables t WHERE t.m = s.before AND NOT EXISTS (
          SELECT 1 FROM tables o WHERE o.m = s.m AND o.invoice_no = t.invoice_no
             AND o.stock_code = t.stock_code AND o.quantity IS NOT DISTINCT FROM t.quantity)) AS n_removed,
       (SELECT count(*) FROM tables t WHERE t.m = s.m) AS n_rows
FROM steps s
"""

# The fragments after ``CORRECTIONS``; rows of ``table_4`` that become equal stay apart.
SQL_CHANGES_REFERENCE_SQL = _CLEAN_CHANGES + """,
last AS (SELECT invoice_no, stock_code, arg_max(op, (changed_at, change_id)) AS op,
                arg_max(quantity, (changed_at, change_id)) AS q
         FROM valid GROUP BY invoice_no, stock_code),
split AS (SELECT * EXCLUDE (country), trim(tok, ' ') AS country
          FROM invoice_lines, unnest(coalesce(string_split(country, ','), [NULL])) AS u(tok)),
lines AS (
  SELECT b.invoice_no, b.stock_code, CASE WHEN l.op IS NULL THEN b.quantity ELSE l.q END AS quantity
  FROM base b LEFT JOIN last l ON b.invoice_no = l.invoice_no AND b.stock_code = l.stock_code
  WHERE l.op IS NULL OR l.op <> 'DELETE'
  UNION ALL
  SELECT invoice_no, stock_code, q FROM last l WHERE op <> 'DELETE' AND NOT EXISTS (
    SELECT 1 FROM base b WHERE b.invoice_no = l.invoice_no AND b.stock_code = l.stock_code))
SELECT table_name, invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
FROM (SELECT 'table_1' AS table_name, stock_code, description, coalesce(unit_price, 0) AS unit_price
      FROM (SELECT DISTINCT stock_code, description, unit_price FROM split)
      UNION ALL BY NAME SELECT DISTINCT 'table_2' AS table_name, customer_id, country FROM split
                        WHERE country IN ('Netherlands', 'Norway') OR country IS NULL
      UNION ALL BY NAME SELECT DISTINCT 'table_3' AS table_name, invoice_no, invoice_date, customer_id FROM split
      UNION ALL BY NAME SELECT 'table_4' AS table_name, * FROM lines)
"""
