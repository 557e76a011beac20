import math

from visitflow.operators import quality as q


def test_validation_reports_every_failure(spark):
    df = spark.createDataFrame([(1, None, 1.0), (2, "x", math.nan)], "a long, b string, c double")
    rows = {r.check: (r.passed, r.failed_rows) for r in q.validate(df, ["a", "z"]).collect()}
    assert rows["required:a"] == (True, 0)
    assert rows["required:z"] == (False, 0)
    assert rows["missing:b"] == (False, 1)
    assert rows["missing:c"] == (False, 1)
    assert rows["missing:a"] == (True, 0)
    assert rows["verdict"] == (False, 3)


def test_empty_frame_passes(spark):
    df = spark.createDataFrame([], "a long, b string")
    rows = {r.check: r.passed for r in q.validate(df, ["a"]).collect()}
    assert all(rows.values())


def test_missing_values(spark):
    df = spark.createDataFrame([("", None), (" ", "x"), (None, "")], "a string, b string")
    rows = {r.column_name: (r.nulls, r.empties, r.total_rows, r.any_missing) for r in q.missing_values(df).collect()}
    assert rows == {"a": (1, 1, 3, True), "b": (1, 1, 3, True)}


def test_profile_counts_leaf_bytes(spark):
    df = spark.createDataFrame(
        [("ab", 1, [("é", True)]), (None, None, None)],
        "s string, n long, arr array<struct<t:string,f:boolean>>",
    )
    row = q.profile(df, "t").first()
    # 'ab' = 2, long = 8, 'é' = 2 UTF-8 bytes, boolean = 1
    assert (row.rows, row.columns, row.data_bytes) == (2, 3, 13)


def test_repeat_summary(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a long, b string")
    row = q.repeat_summary(df, "t").first()
    assert (row.rows, row.distinct_rows, row.duplicated_rows) == (3, 2, 1)
