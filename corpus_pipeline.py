"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that its predecessor kept and returns documents of
the same columns; the last returns their places in training sequences. Stages are
written as Parquet in between, so a failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normsmith.llm import bin_packing, language_mixture, line_runs, phrase_index, simhash_index
from normsmith.session import new_checkpoint_location
from normsmith.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a recognised language; missing language labels are filled in.
    Texts that are empty or have no letters are rejected. If no document has a label
    to learn from, the others stay without one."""
    model = language_mixture.learn_languages(docs)
    if not model.languages:  # letters as language_mixture.LETTER has them
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_mixture.identify_languages(docs, model)
    return (found.where(F.col("lang_pred") != language_mixture.UNDETERMINED)
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns))


def first_seen_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines of earlier ones; those left blank go."""
    kept = line_runs.drop_repeated_lines(docs)
    return (kept.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^ \t-\r]"))
            .withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Exactly one row of each group of near duplicates: the document with the
    smallest id, or one without an id if none of the group has one. Repeated rows
    are duplicates like any other."""
    location = new_checkpoint_location(spark, "distinct_documents")
    # Ids may repeat or be missing; a row is known by a number stored with it.
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(location)
    rows = spark.read.parquet(location)
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    first = (simhash_index.near_duplicates(rows.select(key.alias("doc_id"), "text"), words=3, max_bits=2)
             .where("doc_id = component_id").select("doc_id._row"))
    return rows.join(first, "_row", "left_semi").select(docs.columns)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with benchmark passages cut out; those left without words go."""
    found = phrase_index.find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    text = phrase_index.without_spans(F.col("text"), F.col("hits.spans"))
    return (found.withColumn("text", text)
            .where((F.size("hits.spans") == 0) | F.col("text").rlike(r"[^\x00-/:-@\[-`{-\x7f]"))
            .withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in sequences of 2048 words."""
    return bin_packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("repeated lines", first_seen_lines),
    ("near duplicates", distinct_documents),
    ("benchmark passages", without_benchmark_text),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    location = new_checkpoint_location(spark, "corpus_pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{location}/{k}")
        docs = spark.read.parquet(f"{location}/{k}")
    return docs
