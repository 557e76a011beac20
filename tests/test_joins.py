import pytest

from visitflow.operators import joins
from visitflow.operators.joins import check_inputs, duplicated_rows, full_join, project, repeated_join_rows


def test_null_safe_keys(spark):
    left = spark.createDataFrame([(None, "a"), ("x", "b")], "k string, v string")
    right = spark.createDataFrame([(None, 1), ("None", 2), ("x", 3)], "k string, w long")
    rows = {(r.k, r.v, r.w) for r in full_join(left, right, ["k"]).collect()}
    assert rows == {(None, "a", 1), ("x", "b", 3)}
    strict = {(r.k, r.w) for r in full_join(left, right, ["k"], null_safe=False).collect()}
    assert strict == {("x", 3)}


def test_keys_compare_as_text(spark):
    left = spark.createDataFrame([(7, "a"), (1501583974, "b")], "k long, v string")
    right = spark.createDataFrame([("7", 1), ("007", 2), ("1501583974", 3)], "k string, w long")
    rows = sorted((r.k, r.w) for r in full_join(left, right, ["k"]).collect())
    assert rows == [("1501583974", 3), ("7", 1)]
    doubles = spark.createDataFrame([(1501583974.0,)], "k double")
    assert full_join(doubles, right, ["k"]).first().k == "1501583974"


def test_suffixes_and_projection(spark):
    left = spark.createDataFrame([(1, "x", "l")], "k long, sku string, a string")
    right = spark.createDataFrame([(1, "y", "r")], "k long, sku string, b string")
    full = full_join(left, right, ["k"])
    assert full.columns == ["k", "sku_x", "a", "sku_y", "b"]
    with pytest.raises(ValueError):
        project(full, ["k", "sku"])


def test_repeated_names(spark):
    df = spark.createDataFrame([(1, 2)], "a long, b long").toDF("a", "a")
    other = spark.createDataFrame([(1,)], "k long")
    with pytest.raises(ValueError):
        check_inputs(df, other, ["a"], None)


def test_duplicates_count_null_rows(spark):
    df = spark.createDataFrame([(None, "v"), (None, "v"), (None, "v"), (1, "w")], "a long, b string")
    assert duplicated_rows(df) == 2
    assert duplicated_rows(df.limit(0)) == 0


def test_repeated_join_rows_are_counted_from_both_sides(spark):
    left = spark.createDataFrame([(7, "a", None), (7, "a", None), (7, None, "a"), (None, "b", "b"), (8, "c", "c")], "k long, v string, w string")
    right = spark.createDataFrame([("7", 1), ("7", 1), ("7", 2), (None, 3), (None, 3), ("9", 4)], "k string, n long")
    full = full_join(left, right, ["k"])
    assert repeated_join_rows(left, right, ["k"], full.count()) == duplicated_rows(full) == 6
    assert repeated_join_rows(left.limit(0), right, ["k"], 0) == 0


def test_large_inputs_are_joined_by_more_tasks(spark, monkeypatch):
    left = spark.createDataFrame([(k % 50 or None, k % 7) for k in range(300)], "k long, v long")
    right = spark.createDataFrame([(str(k) if k else None, k % 3) for k in range(40)] * 2, "k string, w long")
    plain = full_join(left, right, ["k"])
    expected, repeated = sorted(plain.collect(), key=str), duplicated_rows(plain)
    monkeypatch.setattr(joins, "TASK_ROWS", 20)
    full = full_join(left.hint("merge"), right, ["k"], rows=380)
    assert sorted(full.collect(), key=str) == expected
    assert full.rdd.getNumPartitions() == 20
    assert repeated_join_rows(left, right, ["k"], len(expected), 380) == repeated > 0
    strict = full_join(left, right, ["k"], null_safe=False, rows=380)
    assert sorted(strict.collect(), key=str) == [r for r in expected if r.k is not None]
