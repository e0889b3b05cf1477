"""The corpus operators applied to the tables of one folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from normsmith.llm import (bin_packing, chat_trees, filter_audit, language_mixture, license_scan,
                           line_runs, norm_buckets, phrase_index, secret_scan, simhash_index,
                           suffix_runs, whitening, zip_archives)
from normsmith.session import new_checkpoint_location
from normsmith.sources.tables import read_table


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter, chosen by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main language of every document, learned from the labelled documents
    that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    model = language_mixture.learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = language_mixture.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of every document once lines of earlier documents are dropped."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    kept = line_runs.drop_repeated_lines(docs)
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash_index.near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                        "component_id")


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = phrase_index.find_passages(docs, read_table(spark, base_dir, "benchmark"))
    hit = F.aggregate("hits.spans", F.lit(0).cast("long"),
                      lambda total, s: total + (s["end"] - s["start"]))
    return (found.select("doc_id", "hits", hit.alias("n_hit"))
            .select("doc_id", F.col("hits.n_words").alias("n_words"), "n_hit",
                    F.size("hits.items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 words."""
    return bin_packing.pack_documents(read_table(spark, base_dir, "documents"))


def vector_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others,
    on components scaled to whole numbers. Vectors with a null, a NaN or an infinity
    take no part."""
    # Whole numbers have no NaN or infinity, so these are sorted out before scaling.
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    vectors = read_table(spark, base_dir, "embeddings").select(
        "vec_id", F.when(finite, scaled).alias("vector"))
    return norm_buckets.top_products(vectors, F.col("vec_id") % 50 == 0)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the plain ones and
    the spans of all."""
    found = secret_scan.find_secrets(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    kinds = F.array(*map(F.lit, secret_scan.KINDS))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    named = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    order = lambda s: F.struct(s["start"], F.array_position(kinds, F.replace(
        s["kind"], F.lit("decoded_"), F.lit(""))), s["end"], s["kind"], named(s).alias("name"))
    spans = F.sort_array(F.transform(F.concat("secrets", "hidden_secrets"), order))
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in secret_scan.KINDS],
                        F.sha2(F.array_join(F.transform("secrets", named), ","), 256).alias("base_sha256"),
                        F.array_join(F.transform(spans, lambda s: s["name"]), ",").alias("spans"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices of every document and how freely its text may be used."""
    found = license_scan.find_licenses(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return (found.select("doc_id", "licenses.*")
            .withColumns({name: F.array_join(name, ",") for name in ("base_labels", "labels")}))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What training on the prefix trees of the conversations sees of each one:
    its turns and the text under the loss mask, read back from the trees."""
    read = chat_trees.read_trees(chat_trees.chat_trees(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"],
                                                                 F.lit("\n"))), "")
    trained = F.array_join("trained", "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(turns, 256).alias("turns_sha256"),
                       F.char_length(trained).cast("long").alias("loss_chars"),
                       F.sha2(trained, 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of every document without strings of 400 bytes that occur twice."""
    kept = suffix_runs.remove_repeats(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five quality filters remove from every source, in every order."""
    flags = filter_audit.quality_flags(read_table(spark, base_dir, "documents"),
                                       read_table(spark, base_dir, "labels"))
    return filter_audit.audit_filters(flags, "ABCDE", ["good", "toxic"])


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector along the eight directions in which the vectors vary most, on
    components scaled to whole numbers. ``deviation`` is its squared distance from the
    mean, times the square of the number of vectors, which keeps it whole."""
    scaled = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    vectors = (read_table(spark, base_dir, "embeddings").where(whitening.is_finite("embedding"))
               .select("vec_id", scaled.alias("vector")))
    model = whitening.fit_whitening(vectors)
    done = whitening.whiten(vectors, model)
    apart = F.zip_with("vector", F.array(*map(F.lit, model.sums)).cast("array<long>"),
                       lambda x, total: (x * model.n - total) * (x * model.n - total))
    explained = F.array(*[F.lit(float(e / model.total_variance)) for e in model.variances])
    return (done.where("whitened IS NOT NULL")
            .select("vec_id", F.aggregate(apart, F.lit(0).cast("long"), lambda a, b: a + b).alias("deviation"),
                    F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    "deviation", "whitened", explained.cast("array<double>")[F.col("place")].alias("explained"),
                    F.lit(whitening.identity_error(done)).alias("identity_error")))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page as its record in newly written archives describes it."""
    archives = zip_archives.write_archives(read_table(spark, base_dir, "pages"),
                                           new_checkpoint_location(spark, "archives"))
    id = lambda name: F.nullif(F.replace(name, F.lit("urn:page:"), F.lit("")), F.lit("")).cast("long")
    return zip_archives.read_archives(spark, archives, with_payload=False).select(
        id(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        id(F.col("refers_to")).alias("refers_to"))
