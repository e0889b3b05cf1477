"""Reading declared dependency specs typed by users.

A spec's ``fd_text`` holds items such as ``{A,B}->{C,D}`` separated by commas
outside braces; ``key_text`` names the declared key.  Parsing runs as a Spark
job over the spec table (built-in string functions only); a single checked
spec is then brought to the driver, which needs it to plan fragments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normsmith.fds import FD, FDSpec

ITEM_END = "\x1f"
STATUSES = ("ok", "malformed", "unknown_column", "trivial")


def _items(text: Column) -> Column:
    """The items of a spec text, which commas outside braces separate.

    What a closing brace ends belongs together from the last opening brace on; a
    brace that is never closed holds nothing together."""
    groups = F.split(text, r"\}", -1)

    def mark(group: Column, i: Column) -> Column:
        inside = F.when(i < F.size(groups) - 1, F.substring_index(group, "{", -1)).otherwise("")
        outside = F.substr(group, F.lit(1), F.char_length(group) - F.char_length(inside))
        return F.concat(F.translate(outside, ",", ITEM_END), inside)

    return F.split(F.array_join(F.transform(groups, mark), "}"), ITEM_END, -1)


def _names(side: Column) -> Column:
    """Names of one side: braces dropped, cut at commas, trimmed, empty names
    dropped, repeats removed keeping first appearance."""
    cleaned = F.regexp_replace(side, r"[{}]", "")
    names = F.transform(F.split(cleaned, ",", -1), lambda n: F.trim(n))
    return F.array_distinct(F.filter(names, lambda n: n != F.lit("")))


def parse_fd_specs(specs: DataFrame, columns_by_dataset: dict[str, list[str]]) -> DataFrame:
    """One row per item: ``spec_id, fd_no, lhs, rhs, status``.

    ``status`` is 'malformed' (not exactly one '->' or a side without names),
    else 'unknown_column' (a name is not a column of the spec's dataset), else
    'trivial' (nothing left on the right after removing left names), else
    'ok'.  Empty or null ``fd_text`` gives no rows.
    """
    known = F.create_map(*[x for ds, cols in columns_by_dataset.items()
                           for x in (F.lit(ds), F.array(*[F.lit(c) for c in cols]))])
    items = (specs.filter(F.col("fd_text").isNotNull() & (F.trim("fd_text") != ""))
             .select("spec_id", "dataset",
                     F.posexplode(_items(F.col("fd_text"))).alias("pos", "item")))
    arrow_count = F.size(F.split(F.col("item"), "->", -1)) - 1
    sides = F.split(F.col("item"), "->", -1)
    parsed = items.select(
        "spec_id", "dataset", (F.col("pos") + 1).cast("int").alias("fd_no"),
        F.when(arrow_count == 1, _names(sides[0])).otherwise(F.array().cast("array<string>")).alias("lhs"),
        F.when(arrow_count == 1, _names(sides[1])).otherwise(F.array().cast("array<string>")).alias("raw_rhs"),
        (arrow_count == 1).alias("one_arrow"),
    )
    cols = F.coalesce(known[F.col("dataset")], F.array().cast("array<string>"))
    unknown = F.exists(F.concat("lhs", "raw_rhs"), lambda n: ~F.array_contains(cols, n))
    rhs = F.array_except("raw_rhs", "lhs")
    status = (F.when(~F.col("one_arrow") | (F.size("lhs") == 0) | (F.size("raw_rhs") == 0), "malformed")
              .when(unknown, "unknown_column")
              .when(F.size(rhs) == 0, "trivial")
              .otherwise("ok"))
    return parsed.select("spec_id", "fd_no", "lhs", rhs.alias("rhs"), status.alias("status"))


def parse_key(key_text) -> list[str]:
    """Declared key text ``'a, b'`` as ``['a', 'b']``."""
    if key_text is None:
        return []
    return [n.strip() for n in key_text.split(",") if n.strip()]


def load_spec(specs: DataFrame, spec_id: int, columns_by_dataset: dict[str, list[str]]) -> tuple[str, FDSpec]:
    """Parse one spec and return ``(dataset, FDSpec)`` for planning.

    Raises ``ValueError`` when any item is not 'ok' or a key name is unknown,
    before any job reads the data table.  Only this spec's items (a few
    names) are collected.
    """
    one = specs.filter(F.col("spec_id") == spec_id)
    head = one.select("dataset", "key_text").first()
    if head is None:
        raise ValueError(f"no spec {spec_id}")
    dataset = head["dataset"]
    rows = parse_fd_specs(one, columns_by_dataset).orderBy("fd_no").collect()
    bad = [(r["fd_no"], r["status"]) for r in rows if r["status"] != "ok"]
    if bad:
        raise ValueError(f"spec {spec_id} has items that cannot drive a split: {bad}")
    key = parse_key(head["key_text"])
    cols = columns_by_dataset.get(dataset, [])
    unknown = [k for k in key if k not in cols]
    if unknown:
        raise ValueError(f"spec {spec_id} key names unknown columns {unknown}")
    fds = tuple(FD(tuple(r["lhs"]), tuple(r["rhs"])) for r in rows)
    return dataset, FDSpec(fds, tuple(key))
