"""UPDATE, DELETE, MERGE and INSERT statements as users type them.

Spark parses the statements but carries them out on few kinds of tables, and file tables
aren't among them. So the conditions and values that its parser finds are handed to the
functions of ``mutate``, which know how the table is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from normsmith.operators import mutate
from normsmith.operators.mutate import Action
from normsmith.operators.parts import layout
from normsmith.operators.store import qualified


def _items(sequence) -> list:
    return [sequence.apply(i) for i in range(sequence.size())]


def _column(spark: SparkSession, expression) -> Column:
    return Column(spark._jvm.org.apache.spark.sql.classic.ExpressionUtils.column(expression))


def _frame(spark: SparkSession, plan) -> DataFrame:
    return DataFrame(spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(spark._jsparkSession, plan), spark)


def _target(spark: SparkSession, plan) -> tuple[str, str | None]:
    """The stored table (``db.name``) that a statement names, and its alias."""
    alias = None
    if plan.getClass().getSimpleName() == "SubqueryAlias":
        alias, plan = plan.alias(), plan.child()
    if plan.getClass().getSimpleName() != "UnresolvedRelation":
        raise ValueError("only a stored table can be changed")
    *before, name = _items(plan.multipartIdentifier())
    table = f"{before[-1] if before else spark.catalog.currentDatabase()}.{name}"
    stored = qualified(*table.split(".", 1))
    if not spark.catalog.tableExists(stored):
        raise ValueError(f"no table {table}")
    if spark.catalog.getTable(stored).tableType == "VIEW" and layout(spark, table) is None:
        raise ValueError(f"{table} is a view; change the tables that it reads")
    return table, alias


def _values(spark: SparkSession, table: str, assignments) -> dict[str, Column]:
    """What each column of ``table`` is set to; names may differ in case."""
    columns = {c.lower(): c for c in spark.table(qualified(*table.split(".", 1))).columns}
    values = {}
    for assignment in _items(assignments):
        parts = _items(assignment.key().nameParts())
        name = columns.get(parts[-1].lower())
        if name is None or name in values:
            raise ValueError(f"{table} has no column {parts[-1]}" if name is None else f"{name} is set twice")
        values[name] = _column(spark, assignment.value())
    return values


def _actions(spark: SparkSession, table: str, source: DataFrame, clauses) -> list[Action]:
    found = []
    for clause in _items(clauses):
        kind = clause.getClass().getSimpleName()
        condition = _column(spark, clause.condition().get()) if clause.condition().isDefined() else None
        if kind == "DeleteAction":
            values = None
        elif kind in ("UpdateStarAction", "InsertStarAction"):
            values = {c: source[c] for c in spark.table(qualified(*table.split(".", 1))).columns}
        else:
            values = _values(spark, table, clause.assignments())
        found.append(Action(values, condition))
    return found


def change_by_text(spark: SparkSession, text: str) -> bool:
    """Carry out ``text`` if it is an UPDATE, a DELETE or a MERGE, or an INSERT into a
    table stored in parts; returns whether it was. Table names without a database
    belong to the current one.

    Nulls count as in SQL: a condition that is null selects no row. Errors are raised
    before the table changes, and the change is stored when the call returns. A WITH clause
    before the statement is not supported; use a subquery.
    """
    plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(text)
    kind = plan.getClass().getSimpleName()
    if kind == "UpdateTable":
        table, alias = _target(spark, plan.table())
        condition = _column(spark, plan.condition().get()) if plan.condition().isDefined() else F.lit(True)
        mutate.update_rows(spark, table, _values(spark, table, plan.assignments()), condition, alias)
    elif kind == "DeleteFromTable":
        table, alias = _target(spark, plan.table())
        mutate.delete_rows(spark, table, _column(spark, plan.condition()), alias)
    elif kind == "MergeIntoTable":
        table, alias = _target(spark, plan.targetTable())
        source = _frame(spark, plan.sourceTable())
        mutate.merge_rows(spark, table, source, _column(spark, plan.mergeCondition()), *[
            _actions(spark, table, source, clauses) for clauses in (
                plan.matchedActions(), plan.notMatchedActions(), plan.notMatchedBySourceActions())], alias)
    elif kind == "InsertIntoStatement" and not plan.overwrite():
        try:
            table, _ = _target(spark, plan.table())
        except ValueError:
            return False
        if layout(spark, table) is None:
            return False
        rows, columns = _frame(spark, plan.query()), spark.table(qualified(*table.split(".", 1))).columns
        named = _items(plan.userSpecifiedCols()) or (rows.columns if plan.byName() else columns)
        if len(named) != len(rows.columns) or not {c.lower() for c in named} <= {c.lower() for c in columns}:
            raise ValueError(f"the values don't fit the columns of {table}")
        given = dict(zip([c.lower() for c in named], rows.columns))
        rows = rows.toDF(*[f"_{i}" for i in range(len(given))])
        place = {c: i for i, c in enumerate(given)}
        mutate.add_rows(spark, table, rows.select(*[
            (F.col(f"_{place[c.lower()]}") if c.lower() in place else F.lit(None)).alias(c) for c in columns]))
    else:
        return False
    return True
