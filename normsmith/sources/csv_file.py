"""CSV files with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from normsmith.functions.names import quote


def csv_scan(spark: SparkSession, path: str, schema=None, line_breaks: bool = True, **options) -> DataFrame:
    """Read CSV files with a header, ``"``-quoted cells and doubled quotes.

    Pass ``schema`` in production: inference reads the data an extra time
    and guesses types from it.  Without one, types are inferred.

    Quoted cells may hold line breaks, so each file is read by one task. Large files
    known to have none are read in pieces with ``line_breaks=False``.
    """
    reader = (spark.read.option("header", "true").option("quote", '"')
              .option("escape", '"').option("multiLine", str(line_breaks).lower())
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    for key, value in options.items():
        reader = reader.option(key, value)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def text_schema(schema: str) -> StructType:
    """The columns of ``schema``, all as text."""
    return StructType([StructField(f.name, StringType()) for f in StructType.fromDDL(schema)])


def typed(texts: DataFrame, schema: str, missing=("",)) -> DataFrame:
    """Text columns with the types of ``schema``. Texts in ``missing`` become null; one that
    doesn't fit its type stops the job."""
    cell = lambda name: F.when(~F.col(quote(name)).isin(*missing), F.col(quote(name)))
    return texts.select(*[cell(f.name).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)])
