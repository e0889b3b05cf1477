import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs or longer tuples."""
    def build(rows):
        full = [tuple(r) + (None, None, None)[len(r) - 2:] for r in rows]
        return spark.createDataFrame(full, DOC_SCHEMA)
    return build


@pytest.fixture(scope="session")
def odd_documents(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/documents.parquet")


@pytest.fixture(scope="session")
def small_documents(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet")
