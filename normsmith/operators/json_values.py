"""Values inside text columns that hold nested JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_value(text: str, path: str, kind: str) -> Column:
    """The value at ``path`` (such as ``$.a.b[0]``) of a JSON text as type ``kind``. Null
    where the text is no valid JSON, lacks the path or has another type there."""
    return F.try_variant_get(F.try_parse_json(text), path, kind)


def sum_list_values(df: DataFrame, text: str, items: str, key: tuple[str, str], value: tuple[str, str],
                    at_least: int) -> DataFrame:
    """Per key inside the lists at path ``items``: ``key``, the number of texts
    ``n_texts`` that have an item of it with a value of ``at_least`` or more, and the
    ``total`` of these values. ``key`` and ``value`` are paths within an item and their types.

    One more row, without key and total, counts the texts that are no valid JSON. A
    null text counts nowhere; items without key or value are left out. Every text is parsed once.
    """
    value_type = value[1]
    # Each item is cast by itself, so that one of another form costs only itself.
    parsed = df.where(F.col(text).isNotNull()).select(F.try_parse_json(text).alias("json")).select(
        F.col("json").isNull().alias("broken"), F.try_variant_get("json", items, "array<variant>").alias("items"))
    found = F.transform("items", lambda i: F.struct(F.try_variant_get(i, *key).alias("key"),
                                                    F.try_variant_get(i, *value).alias("value")))
    good = F.filter(found, lambda i: i["key"].isNotNull() & (i["value"] >= at_least))
    entry = lambda key, value, texts: F.struct(
        key.alias("key"), value.cast(value_type).alias("value"), F.lit(texts).cast("long").alias("text"))
    keys = F.array_distinct(F.transform(good, lambda i: i["key"]))  # a text counts once for each key
    counted = F.concat(F.transform(good, lambda i: entry(i["key"], i["value"], 0)),
                       F.transform(keys, lambda k: entry(k, F.lit(None), 1)))
    broken = F.array(entry(F.lit(None).cast(key[1]), F.lit(None), 1))
    rows = parsed.select(F.inline(F.when(F.col("broken"), broken).otherwise(counted)))
    sums = rows.groupBy("key").agg(F.sum("text").alias("n_texts"), F.sum("value").alias("total"))
    none = df.sparkSession.range(1).select(F.lit(None).cast(key[1]).alias("key"), F.lit(0).cast("long").alias("n_texts"),
                                           F.lit(None).cast("long").alias("total"))
    return (sums.unionByName(none).groupBy("key").agg(F.sum("n_texts").alias("n_texts"), F.sum("total").alias("total")))
