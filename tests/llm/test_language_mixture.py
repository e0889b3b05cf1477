from pyspark.sql import functions as F

from normsmith.llm.language_mixture import identify_languages, learn_languages
from normsmith.llm.queries import held_out

# Sentences made up for the test.
ENGLISH = "the weather was good and they walked through the town with their friends"
GERMAN = "das wetter war schön und sie gingen mit ihren freunden durch die ganze stadt"


def test_small_rows(documents):
    train = documents([(1, ENGLISH, "en"), (2, GERMAN, "de"), (3, None, "en"), (4, "text", None)])
    model = learn_languages(train)
    assert model.languages == ["de", "en"]
    docs = documents([(1, "they walked with friends"), (2, "sie gingen durch die stadt"),
                      (3, None), (4, ""), (5, "12 34 !!"), (None, "THE WEATHER"),
                      (6, ENGLISH + " " + GERMAN + " " + GERMAN), (7, "x" * 3_000_000),
                      (8, (ENGLISH + " ") * 30_000), (9, "٣٤"), (10, "½ Ⅷ ²")])
    found = {r.doc_id: r for r in identify_languages(docs.withColumn("score", F.lit("old")), model)
             .collect()}
    assert [found[k].lang_pred for k in (1, 2, 3, 4, 5, 9, 10, None, 8)] == [
        "en", "de", "und", "und", "und", "und", "und", "en", "en"]
    assert found[6].lang_pred == "de" and 0.5 < found[6].score < 0.8
    assert found[1].score == 1 and found[3].score == 0
    assert identify_languages(documents([]), model).count() == 0


def test_nothing_learned(documents):
    model = learn_languages(documents([(1, "text", None)]))
    assert identify_languages(documents([(1, "text")]), model).first().lang_pred == "und"


def test_held_out_accuracy(spark, small_documents):
    kept = held_out(F.col("doc_id"))
    model = learn_languages(small_documents.where(~kept))
    tested = identify_languages(small_documents.where(kept & F.col("lang").isNotNull()), model)
    right = tested.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.95
