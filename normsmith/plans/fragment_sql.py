"""SQL that users run over the BCNF fragments of the invoice lines.

The fragments are ``table_1`` (stock_code, description, unit_price),
``table_2`` (customer_id, country), ``table_3`` (invoice_no, invoice_date,
customer_id) and ``table_4`` (invoice_no, stock_code, quantity).  Each query
text below is plain Spark SQL over those names; ``run_on_fragments`` makes
them visible.  Spark's optimizer prunes every fragment to the columns a query
reads and pushes filters into the fragment plans.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normsmith.operators.store import folder_database, quote
from normsmith.operators.typed_changes import change_by_text
from normsmith.session import new_checkpoint_location
from normsmith.plans.retail import retail_bcnf, run_on_fragments, store_retail_fragments

# Invoice date text as a timestamp: 'M/d/yyyy H:mm', else 'yyyy-MM-dd HH:mm:ss'.
_PARSED_TIME = """coalesce(
    CASE WHEN {c} RLIKE '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}\\\\z' THEN
      try_make_timestamp_ntz(int(regexp_extract({c}, '/([0-9]+) ', 1)),
                             int(regexp_extract({c}, '^([0-9]+)/', 1)),
                             int(regexp_extract({c}, '^[0-9]+/([0-9]+)/', 1)),
                             int(regexp_extract({c}, ' ([0-9]+):', 1)),
                             int(regexp_extract({c}, ':([0-9]+)$', 1)), 0) END,
    CASE WHEN {c} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-5][0-9]\\\\z' THEN
      try_make_timestamp_ntz(int(substr({c}, 1, 4)), int(substr({c}, 6, 2)), int(substr({c}, 9, 2)),
                             int(substr({c}, 12, 2)), int(substr({c}, 15, 2)), int(substr({c}, 18, 2))) END)"""


def parsed_time_sql(column: str) -> str:
    return _PARSED_TIME.format(c=column)


PRODUCT_FILTER_SQL = """
SELECT stock_code, description, unit_price,
       CASE WHEN unit_price IS NULL THEN 'none' WHEN unit_price < 2 THEN 'low'
            WHEN unit_price < 10 THEN 'mid' ELSE 'high' END AS price_band
FROM table_1
WHERE description LIKE '%MUG%' OR unit_price BETWEEN 10 AND 20 OR unit_price IS NULL
"""

CUSTOMER_SPEND_SQL = """
SELECT t3.customer_id, COUNT(DISTINCT t3.invoice_no) AS n_invoices, COUNT(*) AS n_lines,
       SUM(t4.quantity) AS total_quantity
FROM table_3 t3 JOIN table_4 t4 ON t3.invoice_no = t4.invoice_no
WHERE t3.customer_id IS NOT NULL
GROUP BY t3.customer_id
"""

UNSOLD_PRODUCTS_SQL = """
SELECT DISTINCT t1.stock_code
FROM table_1 t1
WHERE NOT EXISTS (SELECT 1 FROM table_4 t4 WHERE t4.stock_code = t1.stock_code AND t4.quantity > 0)
"""

COUNTRY_MONTH_ROLLUP_SQL = f"""
WITH invoices AS (
  SELECT invoice_no, customer_id, date_format({parsed_time_sql('invoice_date')}, 'yyyy-MM') AS month
  FROM table_3),
sums AS (  -- before countries join: a guest pairs with every country of a guest
  SELECT t3.customer_id, t3.month, COUNT(*) AS n_lines,
         SUM(t4.quantity * CAST(t1.unit_price AS DECIMAL(18,2))) AS revenue
  FROM table_4 t4
  JOIN table_1 t1 ON t4.stock_code <=> t1.stock_code
  JOIN invoices t3 ON t4.invoice_no <=> t3.invoice_no
  GROUP BY t3.customer_id, t3.month),
joined AS (
  SELECT t2.country, s.month, s.n_lines, s.revenue
  FROM sums s JOIN table_2 t2 ON s.customer_id <=> t2.customer_id)
SELECT CAST(grouping_id(country, month) - CASE WHEN grouping_id(country, month) = 3 THEN 1 ELSE 0 END AS INT) AS level,
       country, month, SUM(n_lines) AS n_lines, CAST(COALESCE(SUM(revenue), 0) AS DOUBLE) AS revenue
FROM joined
GROUP BY ROLLUP(country, month)
"""

CUSTOMER_INVOICES_SQL = f"""
SELECT customer_id, invoice_no, invoice_time
FROM (SELECT customer_id, invoice_no, MIN({parsed_time_sql('invoice_date')}) AS invoice_time
      FROM table_3 WHERE customer_id IS NOT NULL
      GROUP BY customer_id, invoice_no)
WHERE invoice_time IS NOT NULL
"""

# Invoices lie in ranges of customer and time, so a customer with many of them spans
# several ranges. Each range is numbered by itself; what the earlier ranges of the same
# customer hold comes from one row for each range.
CUSTOMER_INVOICE_GAPS_SQL = """
WITH numbered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY part, customer_id ORDER BY invoice_time, invoice_no) AS n,
         LAG(struct(invoice_time, invoice_no))
           OVER (PARTITION BY part, customer_id ORDER BY invoice_time, invoice_no) AS previous
  FROM {invoices}),
ranges AS (
  SELECT part, customer_id, COUNT(*) AS n_invoices, MAX(struct(invoice_time, invoice_no)) AS last
  FROM {invoices} GROUP BY part, customer_id),
earlier AS (
  SELECT part, customer_id, LAG(last) OVER (PARTITION BY customer_id ORDER BY part) AS last,
         SUM(n_invoices) OVER (PARTITION BY customer_id ORDER BY part) - n_invoices AS n_before
  FROM ranges)
SELECT n.customer_id, n.invoice_no, n.invoice_time, CAST(n.n + e.n_before AS INT) AS seq,
       coalesce(n.previous, e.last).invoice_no AS prev_invoice_no,
       timestampdiff(MINUTE, coalesce(n.previous, e.last).invoice_time, n.invoice_time) AS minutes_since_prev
FROM numbered n JOIN earlier e ON n.part = e.part AND n.customer_id = e.customer_id
"""

TOP_PRODUCTS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, stock_code) AS INT) AS rank, stock_code, revenue
FROM (
  SELECT t4.stock_code,
         CAST(COALESCE(SUM(t4.quantity * CAST(t1.unit_price AS DECIMAL(18,2))), 0) AS DOUBLE) AS revenue
  FROM table_4 t4 JOIN table_1 t1 ON t4.stock_code = t1.stock_code
  GROUP BY t4.stock_code
  ORDER BY revenue DESC, t4.stock_code
  LIMIT 10)
"""

CODES_DROPPED_SQL = f"""
WITH invoice_years AS (
  SELECT invoice_no, year({parsed_time_sql('invoice_date')}) AS y FROM table_3),
sold AS (
  SELECT t4.stock_code, t3.y
  FROM table_4 t4 JOIN invoice_years t3 ON t4.invoice_no = t3.invoice_no)
SELECT stock_code FROM sold WHERE y = 2024
EXCEPT
SELECT stock_code FROM sold WHERE y = 2025
"""

INVOICE_DATE_PARTS_SQL = f"""
SELECT invoice_date, t AS invoice_time, CAST(weekday(t) + 1 AS INT) AS weekday,
       CAST(hour(t) AS INT) AS hour
FROM (SELECT invoice_date, {parsed_time_sql('invoice_date')} AS t
      FROM (SELECT DISTINCT invoice_date FROM table_3))
"""


def _lazy(spark: SparkSession, base_dir: str, text: str) -> DataFrame:
    return run_on_fragments(spark, retail_bcnf(spark, base_dir).tables, text)


def sql_filter_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lazy(spark, base_dir, PRODUCT_FILTER_SQL)


def sql_join_customer_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lazy(spark, base_dir, CUSTOMER_SPEND_SQL)


def sql_subquery_unsold_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lazy(spark, base_dir, UNSOLD_PRODUCTS_SQL)


def sql_aggregate_rollup_country_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lazy(spark, base_dir, COUNTRY_MONTH_ROLLUP_SQL)


def invoice_gaps(invoices: DataFrame) -> DataFrame:
    """Every invoice (``customer_id, invoice_no, invoice_time``) with its number in
    the customer's order of time and the gap since the one before."""
    spark = invoices.sparkSession
    path = new_checkpoint_location(spark, "customer_invoices")  # range numbers must not change
    (invoices.repartitionByRange("customer_id", "invoice_time", "invoice_no")
     .withColumn("part", F.spark_partition_id()).write.parquet(path))
    return spark.sql(CUSTOMER_INVOICE_GAPS_SQL, invoices=spark.read.parquet(path))


def sql_window_customer_invoice_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return invoice_gaps(_lazy(spark, base_dir, CUSTOMER_INVOICES_SQL))


def sql_topk_products_by_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lazy(spark, base_dir, TOP_PRODUCTS_SQL)


def sql_setops_codes_dropped(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lazy(spark, base_dir, CODES_DROPPED_SQL)


def sql_scalars_invoice_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lazy(spark, base_dir, INVOICE_DATE_PARTS_SQL)


# What each customer's invoices of a month hold: invoice numbers (kind 1) and products
# (kind 2), each once. Products are known by a number.
CUSTOMER_FACTS_SQL = """
SELECT DISTINCT t3.customer_id, date_format({time}, 'yyyy-MM') AS month, f.kind, f.id
FROM table_3 t3 JOIN table_4 t4 ON t3.invoice_no = t4.invoice_no
JOIN codes c ON t4.stock_code <=> c.stock_code
LATERAL VIEW explode(array(named_struct('kind', 1, 'id', t3.invoice_no),
                           named_struct('kind', 2, 'id', IF(c.stock_code IS NULL, NULL, c.id)))) x AS f
""".format(time=parsed_time_sql("t3.invoice_date"))

# Facts of guests are many and each counts in every guest country, so they become bitmaps first.
COUNTRY_BITMAPS_SQL = """
WITH named AS (
  SELECT t2.country, f.month, f.kind, f.id FROM facts f JOIN table_2 t2 ON f.customer_id = t2.customer_id
  UNION ALL
  SELECT t2.country, m.month, 3, m.customer_id
  FROM (SELECT DISTINCT customer_id, month FROM facts WHERE customer_id IS NOT NULL) m
  JOIN table_2 t2 ON m.customer_id = t2.customer_id),
guests AS (
  SELECT customer_id, month, kind, bitmap_bucket_number(id) AS bucket,
         bitmap_construct_agg(bitmap_bit_position(id)) AS bits
  FROM facts WHERE customer_id IS NULL GROUP BY customer_id, month, kind, bitmap_bucket_number(id))
SELECT country, month, kind, bitmap_bucket_number(id) AS bucket, bitmap_construct_agg(bitmap_bit_position(id)) AS bits
FROM named GROUP BY country, month, kind, bitmap_bucket_number(id)
UNION ALL
SELECT t2.country, g.month, g.kind, g.bucket, g.bits
FROM guests g JOIN table_2 t2 ON g.customer_id <=> t2.customer_id
"""

# Bitmaps of a level are merged into those of the next, so every level counts exactly.
DISTINCT_COUNTS_SQL = """
WITH months AS (SELECT country, month, kind, bucket, bitmap_or_agg(bits) AS bits
                FROM bitmaps GROUP BY country, month, kind, bucket),
countries AS (SELECT country, kind, bucket, bitmap_or_agg(bits) AS bits FROM months GROUP BY country, kind, bucket),
total AS (SELECT kind, bucket, bitmap_or_agg(bits) AS bits FROM countries GROUP BY kind, bucket),
levels AS (SELECT 0 AS level, country, month, kind, bits FROM months
           UNION ALL SELECT 1, country, NULL, kind, bits FROM countries
           UNION ALL SELECT 2, NULL, NULL, kind, bits FROM total
           UNION ALL SELECT 2, NULL, NULL, 0, NULL)
SELECT level, country, month,
       coalesce(sum(bitmap_count(bits)) FILTER (WHERE kind = 1), 0) AS n_invoices,
       coalesce(sum(bitmap_count(bits)) FILTER (WHERE kind = 3), 0) AS n_customers,
       coalesce(sum(bitmap_count(bits)) FILTER (WHERE kind = 2), 0) AS n_products
FROM levels GROUP BY level, country, month
"""


def sql_distinct_counts_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct invoices, customers and products of the joined fragments per country and
    month (level 0), per country (1) and in total (2), exact on every level."""
    tables = retail_bcnf(spark, base_dir).tables
    path = new_checkpoint_location(spark, "distinct_counts")
    (tables["table_1"].select("stock_code").distinct().withColumn("id", F.monotonically_increasing_id() + 1)
     .write.parquet(f"{path}/codes"))  # stored, so that a product keeps its number
    facts = run_on_fragments(spark, {**tables, "codes": spark.read.parquet(f"{path}/codes")}, CUSTOMER_FACTS_SQL)
    facts.write.parquet(f"{path}/facts")
    bitmaps = run_on_fragments(spark, {"table_2": tables["table_2"], "facts": spark.read.parquet(f"{path}/facts")},
                               COUNTRY_BITMAPS_SQL)
    bitmaps.write.parquet(f"{path}/bitmaps")
    return run_on_fragments(spark, {"bitmaps": spark.read.parquet(f"{path}/bitmaps")}, DISTINCT_COUNTS_SQL)


def _in_database(spark: SparkSession, database: str | None, run) -> DataFrame:
    """Run with another current database, then go back to the session's own."""
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database or before)
    try:
        return run()
    finally:
        spark.catalog.setCurrentDatabase(before)


def sql_query(spark: SparkSession, text: str, database: str | None = None, args=None) -> DataFrame:
    """Run any query text a user types, with ``database`` as the default
    namespace for unqualified table names; ``args`` binds named parameters
    (``:name``), never pasted into the text.  Always returns a DataFrame;
    errors raise."""
    return _in_database(spark, database, lambda: spark.sql(text, args=args))


def sql_statement(spark: SparkSession, text: str, database: str | None = None) -> DataFrame:
    """Run a non-query statement and return Spark's result frame; errors raise.

    ``UPDATE``, ``DELETE``, ``MERGE`` and ``INSERT`` change stored tables and are
    written when the call returns (see ``typed_changes``). Others, such as CREATE TABLE
    AS, CREATE VIEW, ALTER TABLE, TRUNCATE and DROP, are Spark's own."""
    def run() -> DataFrame:
        return spark.range(0).select() if change_by_text(spark, text) else spark.sql(text)

    return _in_database(spark, database, run)


# A user's exploratory query over stored fragments: the units sold of every
# product, its line count and distinct customers.
PASSTHROUGH_EXAMPLE_SQL = """
SELECT t1.stock_code, t1.description, COUNT(*) AS n_lines, SUM(t4.quantity) AS units,
       COUNT(DISTINCT t3.customer_id) AS n_customers
FROM table_4 t4
JOIN table_1 t1 ON t4.stock_code = t1.stock_code
JOIN table_3 t3 ON t4.invoice_no = t3.invoice_no
GROUP BY t1.stock_code, t1.description
"""


def sql_query_passthrough(spark: SparkSession, base_dir: str,
                          database: str | None = None) -> DataFrame:
    """Store the fragments, then run a typed SELECT over them as stored."""
    database = database or folder_database("retail_sql_query", base_dir)
    store_retail_fragments(spark, base_dir, database)
    return sql_query(spark, PASSTHROUGH_EXAMPLE_SQL, database)


def sql_statement_session(spark: SparkSession, base_dir: str,
                          database_prefix: str | None = None) -> DataFrame:
    """Store the fragments, then run a session of user statements against
    them: create a table as select, a view over it, add a column, rename the
    table, truncate and drop a scratch copy.  Returns the renamed table.

    Each call works in a database of its own (``<prefix>_<run id>``): tables
    made by ``CREATE TABLE AS`` are owned by the catalog, and a catalog that
    forgot an earlier session's tables refuses to reuse their folders."""
    database_prefix = database_prefix or folder_database("retail_sql_statement", base_dir)
    database = f"{database_prefix}_{uuid.uuid4().hex[:8]}"
    store_retail_fragments(spark, base_dir, database)
    db = quote(database)
    for text in [
        f"DROP TABLE IF EXISTS {db}.big_lines",
        f"DROP TABLE IF EXISTS {db}.big_lines_renamed",
        f"DROP TABLE IF EXISTS {db}.scratch_copy",
        f"DROP VIEW IF EXISTS {db}.big_line_products",
        f"CREATE TABLE {db}.big_lines USING parquet AS "
        f"SELECT invoice_no, stock_code, quantity FROM {db}.table_4 WHERE quantity >= 24",
        f"CREATE VIEW {db}.big_line_products AS "
        f"SELECT b.stock_code, count(*) AS n FROM {db}.big_lines b GROUP BY b.stock_code",
        f"ALTER TABLE {db}.big_lines ADD COLUMNS (note STRING)",
        f"ALTER TABLE {db}.big_lines RENAME TO {db}.big_lines_renamed",
        f"CREATE TABLE {db}.scratch_copy USING parquet AS SELECT * FROM {db}.big_lines_renamed",
        f"TRUNCATE TABLE {db}.scratch_copy",
        f"DROP TABLE {db}.scratch_copy",
    ]:
        sql_statement(spark, text)
    return spark.table(f"{db}.big_lines_renamed")


# DuckDB statements of the same results, computed from the flat table, used
# by the tests.  The fragments are written out here by hand.
_FRAGMENTS_REFERENCE = """
WITH split AS (
  SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
         trim(tok, ' ') AS country
  FROM invoice_lines, unnest(coalesce(string_split(country, ','), [NULL])) AS u(tok)),
t1 AS (SELECT DISTINCT stock_code, description, unit_price FROM split),
t2 AS (SELECT DISTINCT customer_id, country FROM split),
t3 AS (SELECT DISTINCT invoice_no, invoice_date, customer_id,
              coalesce(try_strptime(invoice_date, '%m/%d/%Y %H:%M'),
                       try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S')) AS ts FROM split),
t4 AS (SELECT DISTINCT invoice_no, stock_code, quantity FROM split)
"""

PRODUCT_FILTER_REFERENCE_SQL = _FRAGMENTS_REFERENCE + """
SELECT stock_code, description, unit_price,
       CASE WHEN unit_price IS NULL THEN 'none' WHEN unit_price < 2 THEN 'low'
            WHEN unit_price < 10 THEN 'mid' ELSE 'high' END AS price_band
FROM t1 WHERE contains(description, 'MUG') OR (unit_price >= 10 AND unit_price <= 20) OR unit_price IS NULL
"""

CUSTOMER_SPEND_REFERENCE_SQL = _FRAGMENTS_REFERENCE + """
SELECT t3.customer_id, count(DISTINCT t3.invoice_no)::BIGINT AS n_invoices, count(*)::BIGINT AS n_lines,
       sum(t4.quantity)::BIGINT AS total_quantity
FROM t3 JOIN t4 USING (invoice_no) WHERE t3.customer_id IS NOT NULL GROUP BY t3.customer_id
"""

UNSOLD_PRODUCTS_REFERENCE_SQL = _FRAGMENTS_REFERENCE + """
SELECT DISTINCT stock_code FROM t1
WHERE stock_code NOT IN (SELECT stock_code FROM t4 WHERE quantity > 0 AND stock_code IS NOT NULL)
"""

COUNTRY_MONTH_ROLLUP_REFERENCE_SQL = _FRAGMENTS_REFERENCE + """,
j AS (SELECT t2.country, strftime(t3.ts, '%Y-%m') AS month, t4.quantity, t1.unit_price
      FROM t4 JOIN t1 ON t4.stock_code IS NOT DISTINCT FROM t1.stock_code
              JOIN t3 ON t4.invoice_no IS NOT DISTINCT FROM t3.invoice_no
              JOIN t2 ON t3.customer_id IS NOT DISTINCT FROM t2.customer_id)
SELECT 0 AS level, country, month, count(*)::BIGINT AS n_lines,
       coalesce(sum(quantity * CAST(unit_price AS DECIMAL(18,2))), 0)::DOUBLE AS revenue
FROM j GROUP BY country, month
UNION ALL
SELECT 1, country, NULL, count(*), coalesce(sum(quantity * CAST(unit_price AS DECIMAL(18,2))), 0)::DOUBLE
FROM j GROUP BY country
UNION ALL
SELECT 2, NULL, NULL, count(*), coalesce(sum(quantity * CAST(unit_price AS DECIMAL(18,2))), 0)::DOUBLE FROM j
"""

CUSTOMER_INVOICE_GAPS_REFERENCE_SQL = _FRAGMENTS_REFERENCE + """,
inv AS (SELECT customer_id, invoice_no, min(ts) AS invoice_time FROM t3
        WHERE customer_id IS NOT NULL GROUP BY customer_id, invoice_no HAVING min(ts) IS NOT NULL),
o AS (SELECT *, row_number() OVER w AS seq, lag(invoice_no) OVER w AS prev_invoice_no,
             lag(invoice_time) OVER w AS prev_time
      FROM inv WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_time, invoice_no))
SELECT customer_id, invoice_no, invoice_time, seq::INT AS seq, prev_invoice_no,
       (epoch(invoice_time) - epoch(prev_time))::BIGINT // 60 AS minutes_since_prev
FROM o
"""

TOP_PRODUCTS_REFERENCE_SQL = _FRAGMENTS_REFERENCE + """,
r AS (SELECT t4.stock_code, coalesce(sum(t4.quantity * CAST(t1.unit_price AS DECIMAL(18,2))), 0)::DOUBLE AS revenue
      FROM t4 JOIN t1 ON t4.stock_code = t1.stock_code GROUP BY t4.stock_code)
SELECT row_number() OVER (ORDER BY revenue DESC, stock_code)::INT AS rank, stock_code, revenue
FROM r ORDER BY revenue DESC, stock_code LIMIT 10
"""

CODES_DROPPED_REFERENCE_SQL = _FRAGMENTS_REFERENCE + """
SELECT DISTINCT t4.stock_code FROM t4 JOIN t3 USING (invoice_no) WHERE year(t3.ts) = 2024
EXCEPT
SELECT DISTINCT t4.stock_code FROM t4 JOIN t3 USING (invoice_no) WHERE year(t3.ts) = 2025
"""

INVOICE_DATE_PARTS_REFERENCE_SQL = _FRAGMENTS_REFERENCE + """
SELECT DISTINCT invoice_date, ts AS invoice_time, isodow(ts)::INT AS weekday, hour(ts)::INT AS hour FROM t3
"""

DISTINCT_COUNTS_REFERENCE_SQL = _FRAGMENTS_REFERENCE + """,
j AS (SELECT t2.country, strftime(t3.ts, '%Y-%m') AS month, t4.invoice_no, t3.customer_id, t4.stock_code
      FROM t4 JOIN t3 ON t4.invoice_no IS NOT DISTINCT FROM t3.invoice_no
              JOIN t2 ON t3.customer_id IS NOT DISTINCT FROM t2.customer_id)
SELECT 0 AS level, country, month, count(DISTINCT invoice_no) AS n_invoices,
       count(DISTINCT customer_id) AS n_customers, count(DISTINCT stock_code) AS n_products
FROM j GROUP BY country, month
UNION ALL SELECT 1, country, NULL, count(DISTINCT invoice_no), count(DISTINCT customer_id), count(DISTINCT stock_code)
FROM j GROUP BY country
UNION ALL SELECT 2, NULL, NULL, count(DISTINCT invoice_no), count(DISTINCT customer_id), count(DISTINCT stock_code)
FROM j
"""
