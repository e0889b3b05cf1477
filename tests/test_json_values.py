from normsmith.operators.json_values import json_value, sum_list_values


def test_sums_by_path(spark):
    # Texts made up for the test, some of them broken on purpose.
    texts = ['{"a": {"l": [{"k": "x", "v": {"q": 2}}, {"k": "x", "v": {"q": 3}}, {"k": "y", "v": {"q": -1}}]}}',
             '{"a": {"l": [{"k": "x", "v": {"q": 5}}, {"k": "y", "v": 7}, {"v": {"q": 9}}, 3, null]}}',
             '{"a": {"l": [{"k": "x", "v": {"q": 5}}]}', "", "[1]", '{"a": {"l": []}}', None, "no json"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    found = sum_list_values(frame, "t", "$.a.l", ("$.k", "string"), ("$.v.q", "long"), at_least=1)
    assert {tuple(r) for r in found.collect()} == {("x", 2, 10), (None, 3, None)}
    assert sorted(map(tuple, frame.select(json_value("t", "$.a.l[0].v.q", "int")).collect()), key=str) == [
        (2,), (5,), *[(None,)] * 6]
    assert [tuple(r) for r in sum_list_values(frame.where("false"), "t", "$.a.l", ("$.k", "string"),
                                              ("$.v.q", "long"), 1).collect()] == [(None, 0, None)]
