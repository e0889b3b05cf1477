"""Looking at the raw invoice lines before any split: shape, previews,
multi-valued cells, repeats and broken dependencies or keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from normsmith.operators import atomic, dependencies as deps, profile
from normsmith.sources import tables as src

DECLARED_KEY = ("invoice_no", "stock_code")


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.table_profile(src.invoice_lines(spark, base_dir))


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five smallest lines ordered by every column, nulls first."""
    return profile.preview(src.invoice_lines(spark, base_dir), 5)


def multivalued_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return atomic.multivalued_rows(src.invoice_lines(spark, base_dir))


def check_1nf_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return atomic.check_1nf(src.invoice_lines(spark, base_dir))


def normalize_1nf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every comma-holding text column split into one trimmed token per row."""
    return atomic.normalize_1nf(src.invoice_lines(spark, base_dir))


def dedupe_exact_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.dedupe_exact_rows(src.invoice_lines(spark, base_dir))


def customer_country_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose raw lines name more than one country."""
    return deps.fd_violations(src.invoice_lines(spark, base_dir), ["customer_id"], ["country"])


def declared_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated ``(invoice_no, stock_code)`` values in the raw lines."""
    return deps.key_violations(src.invoice_lines(spark, base_dir), DECLARED_KEY)


# DuckDB statements of the same results, used by the tests.
TABLE_PROFILE_REFERENCE_SQL = """
WITH t AS (SELECT * FROM invoice_lines), n AS (SELECT count(*)::BIGINT AS n_rows FROM t)
SELECT c.position, c.column_name, c.data_type, n.n_rows, 8 AS n_columns, c.n_nulls, c.n_distinct FROM n,
(SELECT 1 AS position, 'invoice_no' AS column_name, 'bigint' AS data_type, count_if(invoice_no IS NULL)::BIGINT AS n_nulls, count(DISTINCT invoice_no)::BIGINT AS n_distinct FROM t
 UNION ALL SELECT 2, 'stock_code', 'string', count_if(stock_code IS NULL), count(DISTINCT stock_code) FROM t
 UNION ALL SELECT 3, 'description', 'string', count_if(description IS NULL), count(DISTINCT description) FROM t
 UNION ALL SELECT 4, 'quantity', 'bigint', count_if(quantity IS NULL), count(DISTINCT quantity) FROM t
 UNION ALL SELECT 5, 'invoice_date', 'string', count_if(invoice_date IS NULL), count(DISTINCT invoice_date) FROM t
 UNION ALL SELECT 6, 'unit_price', 'double', count_if(unit_price IS NULL), count(DISTINCT unit_price) FROM t
 UNION ALL SELECT 7, 'customer_id', 'bigint', count_if(customer_id IS NULL), count(DISTINCT customer_id) FROM t
 UNION ALL SELECT 8, 'country', 'string', count_if(country IS NULL), count(DISTINCT country) FROM t) c
"""

PREVIEW_ROWS_REFERENCE_SQL = """
SELECT * FROM invoice_lines
ORDER BY invoice_no NULLS FIRST, stock_code NULLS FIRST, description NULLS FIRST, quantity NULLS FIRST,
         invoice_date NULLS FIRST, unit_price NULLS FIRST, customer_id NULLS FIRST, country NULLS FIRST
LIMIT 5
"""

MULTIVALUED_CELLS_REFERENCE_SQL = """
SELECT * FROM invoice_lines
WHERE coalesce(contains(stock_code, ','), false) OR coalesce(contains(description, ','), false)
   OR coalesce(contains(invoice_date, ','), false) OR coalesce(contains(country, ','), false)
"""

CHECK_1NF_REFERENCE_SQL = """
SELECT 'stock_code' AS column_name, count_if(contains(stock_code, ','))::BIGINT AS violating_rows,
       min(stock_code) FILTER (WHERE contains(stock_code, ',')) AS example FROM invoice_lines
UNION ALL SELECT 'description', count_if(contains(description, ',')),
       min(description) FILTER (WHERE contains(description, ',')) FROM invoice_lines
UNION ALL SELECT 'invoice_date', count_if(contains(invoice_date, ',')),
       min(invoice_date) FILTER (WHERE contains(invoice_date, ',')) FROM invoice_lines
UNION ALL SELECT 'country', count_if(contains(country, ',')),
       min(country) FILTER (WHERE contains(country, ',')) FROM invoice_lines
"""

DEDUPE_EXACT_ROWS_REFERENCE_SQL = """
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       count(*)::BIGINT AS n_copies
FROM invoice_lines GROUP BY ALL
"""

CUSTOMER_COUNTRY_VIOLATIONS_REFERENCE_SQL = """
SELECT customer_id, count(*)::BIGINT AS n_variants, sum(c)::BIGINT AS n_rows
FROM (SELECT customer_id, country, count(*) AS c FROM invoice_lines GROUP BY customer_id, country)
GROUP BY customer_id HAVING count(*) > 1
"""

DECLARED_KEY_VIOLATIONS_REFERENCE_SQL = """
SELECT invoice_no, stock_code, sum(c)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct_rows
FROM (SELECT *, count(*) AS c FROM invoice_lines GROUP BY ALL)
GROUP BY invoice_no, stock_code HAVING sum(c) > 1
"""

# Rows after splitting every string column that holds a comma somewhere.
NORMALIZE_1NF_REFERENCE_SQL = """
WITH flags AS (
  SELECT bool_or(contains(stock_code, ',')) AS s, bool_or(contains(description, ',')) AS d,
         bool_or(contains(invoice_date, ',')) AS t, bool_or(contains(country, ',')) AS c
  FROM invoice_lines)
SELECT invoice_no, s_tok AS stock_code, d_tok AS description, quantity, t_tok AS invoice_date, unit_price,
       customer_id, c_tok AS country
FROM invoice_lines, flags,
  unnest(CASE WHEN coalesce(flags.s, false) THEN coalesce(string_split(stock_code, ','), [NULL]) ELSE [stock_code] END) AS a(s_raw),
  unnest(CASE WHEN coalesce(flags.d, false) THEN coalesce(string_split(description, ','), [NULL]) ELSE [description] END) AS b(d_raw),
  unnest(CASE WHEN coalesce(flags.t, false) THEN coalesce(string_split(invoice_date, ','), [NULL]) ELSE [invoice_date] END) AS e(t_raw),
  unnest(CASE WHEN coalesce(flags.c, false) THEN coalesce(string_split(country, ','), [NULL]) ELSE [country] END) AS f(c_raw),
  LATERAL (SELECT CASE WHEN flags.s THEN trim(s_raw, ' ') ELSE s_raw END AS s_tok,
                  CASE WHEN flags.d THEN trim(d_raw, ' ') ELSE d_raw END AS d_tok,
                  CASE WHEN flags.t THEN trim(t_raw, ' ') ELSE t_raw END AS t_tok,
                  CASE WHEN flags.c THEN trim(c_raw, ' ') ELSE c_raw END AS c_tok)
"""
