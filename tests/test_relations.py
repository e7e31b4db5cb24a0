"""Products and JSON members on hand-made rows."""

from kestrel.operators import nested, relational


def test_combinations_of_many_values(spark):
    many = spark.range(10_001).selectExpr("cast(id as string) as a")
    few = spark.createDataFrame([("x",), ("y",), ("x",), (None,)], "b string")
    result = relational.combinations(many, "a", [(few, "b")])
    assert result.count() == result.distinct().count() == 20_002


def test_json_members_need_a_whole_json_text(spark):
    texts = ['{"k": 1, "a": "2"}', '{"k": 1} junk', '{"k": null}', '[1]', None, "", '{"k": {"b": 3}}', '{"a": 5}']
    df = spark.createDataFrame(list(enumerate(texts)), "id long, props string")
    found = {r["id"]: (r["keys"], r["value"]) for r in nested.json_keys_and_value(df, "id", "props", "$.k").collect()}
    assert found == {0: (["a", "k"], "1"), 1: (None, None), 2: (["k"], "null"), 3: (None, None), 4: (None, None),
                     5: (None, None), 6: (["k"], '{"b":3}'), 7: (["a"], None)}
    integers = [tuple(r) for r in nested.integer_members(df, "id", "props").collect()]
    assert sorted(integers) == [(0, "k", 1), (7, "a", 5)]
