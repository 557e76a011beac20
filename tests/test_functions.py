import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from visitflow.functions import (
    category_level,
    key_text,
    local_hour_from_seconds,
    parse_number,
    parse_zoned_timestamp,
    utc_date,
    utc_text,
    week_start,
)
from visitflow.functions.parsing import number_failed
from visitflow.functions.times import format_time

UTC = dt.timezone.utc


def test_zoned_timestamps(spark):
    texts = [
        ("2026-07-01 08:00:00.000000 UTC", dt.datetime(2026, 7, 1, 8, 0, 0)),
        ("2026-07-01 01:00:00.000000 PDT", dt.datetime(2026, 7, 1, 8, 0, 0)),
        ("2026-07-01 01:00:00.000000 -07:00", dt.datetime(2026, 7, 1, 8, 0, 0)),
        ("2026-07-01 10:00:00 +02:00", dt.datetime(2026, 7, 1, 8, 0, 0)),
        ("2017-08-01 23:30:00.000000 PDT", dt.datetime(2017, 8, 2, 6, 30, 0)),
        ("2026-07-01 08:00:00.5 UTC", dt.datetime(2026, 7, 1, 8, 0, 0, 500000)),
        ("2026-07-01 08:00:00.123456 UTC", dt.datetime(2026, 7, 1, 8, 0, 0, 123456)),
        ("2026-02-30 08:00:00.000000 UTC", None),
        ("0000-00-00 00:00:00", None),
        ("N/A", None),
        ("", None),
        ("2026-07-01 08:00:00.1234567 UTC", None),
        ("2026-07-01  08:00:00 UTC", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(parse_zoned_timestamp("t")).collect()]
    assert got == [w for _, w in texts]


def test_zoned_timestamp_date_is_utc(spark):
    df = spark.createDataFrame([("2026-07-01 20:00:00.000000 PDT",)], "t string")
    assert df.select(utc_date(parse_zoned_timestamp("t"))).first()[0] == dt.date(2026, 7, 2)


def test_number_rule(spark):
    cases = [
        ("12", 12, False),
        (" 12", 12, False),
        ("12.0", 12, False),
        ("12.00", 12, False),
        ("-3", -3, False),
        ("12.5", None, True),
        ("1e5", None, True),
        ("abc", None, True),
        ("", None, False),
        (None, None, False),
        ("99999999999999999999", None, True),
    ]
    df = spark.createDataFrame([(c,) for c, _, _ in cases], "v string")
    rows = df.select(parse_number("v"), number_failed("v")).collect()
    assert [r[0] for r in rows] == [w for _, w, _ in cases]
    assert [r[1] for r in rows] == [f for _, _, f in cases]


def test_category_levels(spark):
    cases = [
        ("a/b/c/d", ("a", "b", "c")),
        ("a/b/", ("a", "b", "")),
        ("a", ("a", None, None)),
        ("", ("", None, None)),
        (None, (None, None, None)),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "c string")
    rows = df.select(*[category_level("c", i) for i in (1, 2, 3)]).collect()
    assert [tuple(r) for r in rows] == [w for _, w in cases]


def test_key_text(spark):
    df = spark.createDataFrame([(1501583974.0, 7, "007")], "d double, n long, s string")
    row = df.select(
        key_text(F.col("d"), DoubleType()), key_text(F.col("n"), LongType()), key_text(F.col("s"))
    ).first()
    assert tuple(row) == ("1501583974", "7", "007")


def test_calendar_helpers_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1782870832,)], "s long").select(F.timestamp_seconds("s").alias("ts"), "s")
        row = df.select(utc_text("ts"), utc_date("ts"), local_hour_from_seconds("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row[0] == "2026-07-01 01:53:52"
    assert row[1] == dt.date(2026, 7, 1)
    assert row[2] == 18


def test_week_start_is_monday(spark):
    df = spark.createDataFrame([(dt.date(2026, 7, 5),), (dt.date(2026, 7, 6),), (dt.date(2026, 7, 12),)], "d date")
    assert [r[0] for r in df.select(week_start("d")).collect()] == [
        dt.date(2026, 6, 29), dt.date(2026, 7, 6), dt.date(2026, 7, 6)
    ]


def test_formatted_times_are_utc_where_clocks_change(spark):
    """09:30 UTC on this day falls into the hour that Los Angeles has twice."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        texts = [(f"{t}.987654+00:00",) for t in ("2026-11-01T09:30:00", "2026-03-08T10:15:09", "1969-12-31T23:59:59")]
        rows = spark.createDataFrame([*texts, (None,)], "t string")
        got = rows.select(format_time("t"), format_time(F.col("t").cast("timestamp"), "dd/MM/yyyy HH:mm")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in got] == [
        ("2026-11-01 09:30:00", "01/11/2026 09:30"),
        ("2026-03-08 10:15:09", "08/03/2026 10:15"),
        ("1969-12-31 23:59:59", "31/12/1969 23:59"),
        (None, None),
    ]
