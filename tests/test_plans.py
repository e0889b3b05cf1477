"""Plan shape: built-in expressions only, pushed-down scans, no Cartesian
products, no data collected to build a result."""

from normsmith.plans import fragment_sql, retail


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_has_no_python_or_cartesian(spark, small_dir):
    text = plan_text(retail.revenue_by_country_from_fragments(spark, small_dir))
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in text


def test_fragment_query_reads_only_needed_columns(spark, small_dir):
    df = fragment_sql.sql_filter_products(spark, small_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<stock_code:string,description:string,unit_price:double>" in text


def test_rejoin_uses_equi_joins(spark, small_dir):
    text = plan_text(retail.rejoin_flat(spark, small_dir))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_line_invoice_join_reads_buckets_without_shuffle(spark, small_dir):
    df = retail.revenue_by_country_from_fragments(spark, small_dir, database="plan_buckets")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert text.count("Bucketed: true") >= 2
    assert "hashpartitioning(invoice_no" not in text
