import datetime as dt
import math

import pytest

from visitflow.sources import sinks
from visitflow.sources.sinks import append_text_table, as_text, export_csv, read_csv_export


def test_text_table_appends_by_name(spark, workspace):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 7, 1, 8, 0, 0, 999999), dt.date(2026, 7, 1), 5, True, math.nan)],
        "TS timestamp, Day date, N long, Flag boolean, X double",
    )
    append_text_table(workspace, "t", df)
    append_text_table(workspace, "t", df.select("N", "Day"))
    rows = workspace.read("t").collect()
    assert len(rows) == 2
    full = [r for r in rows if r.ts is not None][0]
    assert (full.ts, full.day, full.n, full.flag, full.x) == ("2026-07-01 08:00:00", "2026-07-01", "5", "true", None)
    assert all(t == "string" for _, t in workspace.read("t").dtypes)


def test_lower_case_collision_is_an_error(spark, workspace):
    df = spark.createDataFrame([(1, 2)], "a long, b long").toDF("Col", "COL")
    with pytest.raises(ValueError):
        append_text_table(workspace, "bad", df)


def test_csv_round_trip(spark, workspace):
    # Made-up values chosen to stress quoting.
    values = ['plain', 'comma, inside', 'say "hi"', 'two\nlines', '  padded  ', '', None]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v string, i long")
    path = workspace.path("csv")
    export_csv(df, path)
    export_csv(df, path, append=True)
    back = read_csv_export(spark, path, ["v", "i"])
    got = sorted((r.i, r.v) for r in back.collect())
    want = sorted([(str(i), v) for i, v in enumerate(values)] * 2)
    assert got == want
    assert as_text(df).columns == ["v", "i"]


def test_csv_files_stay_small_enough_for_one_task(spark, workspace, monkeypatch):
    monkeypatch.setattr(sinks, "CSV_FILE_ROWS", 10, raising=False)
    path = workspace.path("small_files")
    export_csv(spark.range(35).coalesce(1), path)
    back = read_csv_export(spark, path, ["id"])
    assert len(back.inputFiles()) == 4
    assert sorted(int(r.id) for r in back.collect()) == list(range(35))
