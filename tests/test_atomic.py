"""First normal form: finding and splitting multi-valued cells."""


from normsmith.operators.atomic import check_1nf, multivalued_columns, multivalued_rows, normalize_1nf


def test_two_split_columns_give_product_of_tokens(spark):
    df = spark.createDataFrame([(1, "p,q", "x,y,z")], "id int, a string, b string")
    out = normalize_1nf(df, ["a", "b"])
    assert out.count() == 6
    assert sorted((r.a, r.b) for r in out.collect()) == sorted(
        (a, b) for a in "pq" for b in "xyz")


def test_null_cell_stays_one_null_row(spark):
    df = spark.createDataFrame([(1, None), (2, "a, b")], "id int, a string")
    rows = sorted(normalize_1nf(df, ["a"]).collect(), key=lambda r: (r.id, r.a or ""))
    assert [(r.id, r.a) for r in rows] == [(1, None), (2, "a"), (2, "b")]


def test_empty_and_repeated_tokens_stay(spark):
    df = spark.createDataFrame([("a,,a,",)], "a string")
    assert [r.a for r in normalize_1nf(df, ["a"]).collect()] == ["a", "", "a", ""]


def test_untrimmed_tokens_on_request(spark):
    df = spark.createDataFrame([("x, y",)], "a string")
    assert [r.a for r in normalize_1nf(df, ["a"], trim=False).collect()] == ["x", " y"]


def test_prose_column_left_out_is_unchanged(spark):
    df = spark.createDataFrame([("a,b", "some, prose")], "tags string, note string")
    out = normalize_1nf(df, ["tags"]).collect()
    assert {r.note for r in out} == {"some, prose"} and len(out) == 2


def test_default_splits_every_comma_column(spark):
    df = spark.createDataFrame([("a,b", "c", 1)], "x string, y string, n int")
    assert multivalued_columns(df) == ["x"]
    assert normalize_1nf(df).columns == ["x", "y", "n"]


def test_check_counts_every_offending_row(spark):
    df = spark.createDataFrame([("a,b", "c"), ("b,a", None), ("z", "q,r")], "x string, y string")
    report = {r.column_name: (r.violating_rows, r.example) for r in check_1nf(df).collect()}
    assert report == {"x": (2, "a,b"), "y": (1, "q,r")}
    assert multivalued_rows(df).count() == 3


def test_1nf_is_idempotent(spark):
    df = spark.createDataFrame([("a, b,c", 1), (None, 2)], "x string, n int")
    once = normalize_1nf(df, ["x"])
    twice = normalize_1nf(once, ["x"])
    assert sorted(once.collect(), key=repr) == sorted(twice.collect(), key=repr)
