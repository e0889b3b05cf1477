"""Storing fragments: catalog tables, fixed-width text columns and JDBC."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from normsmith.functions.names import quote


def qualified(database: str, table: str) -> str:
    return f"{quote(database)}.{quote(table)}"


def folder_database(name: str, base_dir: str) -> str:
    """The database that a job keeps for one input folder, so that jobs over
    different folders never meet in a table."""
    return f"{name}_{hashlib.sha1(base_dir.rstrip('/').encode()).hexdigest()[:10]}"


def ensure_database(spark: SparkSession, database: str) -> str:
    """Create ``database`` if needed; returns its storage location."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def table_location(spark: SparkSession, database: str, table: str) -> str:
    """Where a new version of a stored table goes: a folder of its own, so that
    frames which still read an earlier version can finish."""
    return f"{ensure_database(spark, database)}/{table}/{uuid.uuid4().hex}"


def as_varchar(df: DataFrame, length: int = 255) -> DataFrame:
    """Every column as text of at most ``length`` characters.

    A longer value fails the job with ``raise_error`` instead of being cut,
    since a cast alone does not check the length.
    """
    cols = []
    for c in df.columns:
        text = F.col(quote(c)).cast("string")
        cols.append(F.when(F.length(text) > length,
                           F.raise_error(F.concat(F.lit(f"value of {c} longer than {length}: "),
                                                  F.substring(text, 1, 40))))
                    .otherwise(text).alias(c))
    return df.select(*cols)


def _varchar_ddl(df: DataFrame, length: int) -> str:
    parts = []
    for f in df.schema.fields:
        kind = f"VARCHAR({length})" if f.dataType.typeName() == "string" else f.dataType.simpleString()
        parts.append(f"{quote(f.name)} {kind}")
    return ", ".join(parts)


def store_tables(tables: dict[str, DataFrame], database: str, varchar_length: int | None = None,
                 all_text: bool = False,
                 buckets: dict[str, tuple[int, list[str]]] | None = None) -> dict[str, str]:
    """Write each fragment as a catalog table of ``database``, replacing an
    earlier version, empty fragments too.  Returns table name -> qualified name.

    With ``varchar_length`` string columns are declared ``VARCHAR(n)`` and
    Spark refuses (fails the write on) longer values rather than cutting
    them; ``all_text`` stores every column as such text.  Each write is one
    parallel job; rerunning after a stop rewrites the same tables.

    ``buckets`` maps a table to ``(n, columns)``: the table is stored in n
    hash buckets on those columns (one file per bucket), so later joins and
    aggregations on them between tables bucketed alike need no shuffle.
    """
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    out = {}
    for name, df in tables.items():
        target = qualified(database, name)
        path = table_location(spark, database, name)
        if all_text:
            df = df.select(*[F.col(quote(c)).cast("string").alias(c) for c in df.columns])
        if varchar_length is None:
            writer = df.write
            if buckets and name in buckets:
                n, cols = buckets[name]
                writer = df.repartition(n, *map(quote, cols)).write.bucketBy(n, *cols).sortBy(*cols)
            writer.mode("overwrite").format("parquet").option("path", path).saveAsTable(target)
        else:
            spark.sql(f"DROP TABLE IF EXISTS {target}")
            spark.sql(f"CREATE TABLE {target} ({_varchar_ddl(df, varchar_length)}) "
                      f"USING parquet LOCATION '{path}'")
            df.write.insertInto(target, overwrite=True)
        out[name] = f"{database}.{name}"
    return out


def fits_buckets(df: DataFrame, column: str, buckets: int) -> bool:
    """Whether no value of ``column`` has more rows than one of so many buckets should hold."""
    most, rows = (df.groupBy(quote(column)).agg(F.count(F.lit(1)).alias("n"))
                  .agg(F.max("n"), F.sum("n")).first())
    return (most or 0) * buckets <= (rows or 0)


def store_together(df: DataFrame, database: str, table: str) -> tuple[DataFrame, str | None]:
    """Write ``df`` as ``table`` of ``database``, rows with the same value of its most
    varied column in one bucket. Returns it read back and that column.

    Distinct rows and groups of columns that include it then need no shuffle, however
    many are taken. Where one value has more rows than a bucket should hold, the rows are
    written as they come and the column is None.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    varied = df.agg(*[F.approx_count_distinct(quote(c)).alias(c) for c in df.columns]).first().asDict()
    column = max(varied, key=varied.get)
    most, rows = (df.groupBy(quote(column)).agg(F.count(F.lit(1)).alias("n"))
                  .agg(F.max("n"), F.sum("n")).first())
    if (most or 0) * buckets > (rows or 0):
        column = None
    store_tables({table: df}, database, buckets={table: (buckets, [column])} if column else None)
    return spark.table(qualified(database, table)), column


def store_divided(df: DataFrame, condition: Column, database: str, when_true: str,
                  otherwise: str) -> DataFrame:
    """Write ``df`` once as two tables of ``database``: the rows that meet
    ``condition`` (never null) and the others.  Returns all of them read back."""
    spark = df.sparkSession
    path = table_location(spark, database, when_true)
    df.withColumn("_meets", condition).write.partitionBy("_meets").parquet(path)
    parts = []
    for table, folder in ((when_true, "true"), (otherwise, "false")):
        target = qualified(database, table)
        columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in df.schema)
        spark.sql(f"DROP TABLE IF EXISTS {target}")
        spark.sql(f"CREATE TABLE {target} ({columns}) USING parquet LOCATION '{path}/_meets={folder}'")
        parts.append(spark.table(target))
    return parts[0].unionByName(parts[1])


def replace_groups(spark: SparkSession, table: str, rows: DataFrame, group: str) -> None:
    """Add ``rows`` to ``table`` (``db.name``), which is divided by the column ``group``, its
    last. Groups that ``rows`` has are replaced; no other group is read or written."""
    database, name = table.split(".", 1)
    target = qualified(database, name)
    if not spark.catalog.tableExists(target):
        (rows.write.partitionBy(group).format("parquet")
         .option("path", table_location(spark, database, name)).saveAsTable(target))
    else:
        setting = "spark.sql.sources.partitionOverwriteMode"  # tables take it from the session only
        before = spark.conf.get(setting)
        spark.conf.set(setting, "dynamic")
        try:
            rows.write.insertInto(target, overwrite=True)
        finally:
            spark.conf.set(setting, before)


def read_tables(spark: SparkSession, database: str, names) -> dict[str, DataFrame]:
    return {n: spark.table(qualified(database, n)) for n in names}


def stored_buckets(spark: SparkSession, table: str) -> tuple[int, list[str]] | None:
    """The number and columns of the hash buckets of ``table`` (``db.name``)."""
    database, name = table.split(".", 1)
    target = qualified(database, name)
    columns = [c.name for c in spark.catalog.listColumns(target) if c.isBucket]
    if not columns:
        return None
    described = spark.sql(f"DESCRIBE EXTENDED {target}").where("col_name = 'Num Buckets'")
    return int(described.first()["data_type"]), columns


def replace_table(spark: SparkSession, table: str, new_rows: DataFrame) -> None:
    """Replace the rows of ``table`` (``db.name``) by ``new_rows``, which may
    read it.

    File tables cannot be overwritten while being read and reject
    UPDATE/DELETE/MERGE, so the rows are written once to a new folder, in the
    table's own buckets, and the table is then pointed at that folder in one
    catalog change.  A job that stops earlier leaves the table as it was.  It
    assumes one writer per table.
    """
    database, name = table.split(".", 1)
    version = f"{name}__version_{uuid.uuid4().hex[:10]}"
    buckets = stored_buckets(spark, table)
    store_tables({version: new_rows}, database, buckets={version: buckets} if buckets else None)
    path = spark.sql(f"DESCRIBE EXTENDED {qualified(database, version)}").where(
        "col_name = 'Location'").first()["data_type"]
    spark.sql(f"ALTER TABLE {qualified(database, name)} SET LOCATION '{path}'")
    spark.sql(f"DROP TABLE {qualified(database, version)}")  # its files now belong to the table


def varchar_overflow(tables: dict[str, DataFrame], length: int = 255) -> DataFrame:
    """Per fragment and string column with values longer than ``length``
    characters (code points): ``table_name, column_name, n_values,
    max_length``, ``n_values`` counting distinct such values."""
    parts = []
    for name, df in tables.items():
        for f in df.schema.fields:
            if f.dataType.typeName() != "string":
                continue
            long_values = df.select(F.col(f.name).alias("v")).filter(F.length("v") > length)
            parts.append(long_values.agg(
                F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                F.count_distinct("v").alias("n_values"),
                F.max(F.length("v")).cast("int").alias("max_length")))
    if not parts:
        spark = SparkSession.getActiveSession()
        return spark.createDataFrame(
            [], "table_name string, column_name string, n_values bigint, max_length int")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("n_values") > 0)


def export_jdbc(tables: dict[str, DataFrame], url: str, properties: dict[str, str],
                batch_size: int = 1000, column_types: dict[str, str] | None = None) -> None:
    """Write each fragment to a relational database over JDBC.

    Each table is dropped and recreated (empty ones too), rows are inserted
    in batches of ``batch_size`` by the executors in parallel, and each
    partition commits its own transaction.  ``column_types`` maps table name
    to a ``createTableColumnTypes`` string.  Connection settings are
    arguments, never built in.
    """
    for name, df in tables.items():
        writer = (df.write.format("jdbc").mode("overwrite").option("url", url)
                  .option("dbtable", name).option("batchsize", str(batch_size))
                  .option("truncate", "false").option("isolationLevel", "READ_COMMITTED"))
        for key, value in properties.items():
            writer = writer.option(key, value)
        if column_types and name in column_types:
            writer = writer.option("createTableColumnTypes", column_types[name])
        writer.save()


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    return reader.load()
