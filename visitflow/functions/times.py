"""Calendar math on instants that does not depend on the session time zone.

Spark's ``to_date``, ``hour`` and ``date_format`` read the session time zone. The shop reports
in UTC and in a fixed UTC-7 zone, so these helpers work from epoch seconds instead and give the
same answer whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# The shop's reporting zone: a fixed UTC-7 offset, in seconds.
SHOP_OFFSET_SECONDS = -7 * 3600


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since the epoch of an instant, rounded down."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(1_000_000))


def utc_date_from_seconds(secs: str | Column) -> Column:
    return F.date_from_unix_date(F.floor(_col(secs) / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of an instant."""
    return utc_date_from_seconds(epoch_seconds(ts))


def local_date_from_seconds(secs: str | Column, offset_seconds: int = SHOP_OFFSET_SECONDS) -> Column:
    """Calendar date of epoch seconds in a fixed-offset zone (the shop's UTC-7 by default)."""
    return utc_date_from_seconds(_col(secs) + F.lit(offset_seconds))


def local_hour_from_seconds(secs: str | Column, offset_seconds: int = SHOP_OFFSET_SECONDS) -> Column:
    """Hour of day (0-23) of epoch seconds in a fixed-offset zone."""
    return F.pmod(F.floor((_col(secs) + F.lit(offset_seconds)) / F.lit(3600)), F.lit(24)).cast("int")


def week_start(day: str | Column) -> Column:
    """The Monday that starts the week holding a date."""
    d = _col(day)
    # dayofweek: Sunday=1 ... Saturday=7; Monday is 0 days back.
    return F.date_sub(d, F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)))


def utc_text(ts: str | Column) -> Column:
    """Instant as 'yyyy-MM-dd HH:mm:ss' in UTC, any fraction dropped."""
    secs = epoch_seconds(ts)
    day = utc_date_from_seconds(secs).cast("string")
    sod = F.pmod(secs, F.lit(SECONDS_PER_DAY))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    clock = F.concat_ws(
        ":",
        two(F.floor(sod / 3600)),
        two(F.floor(F.pmod(sod, F.lit(3600)) / 60)),
        two(F.pmod(sod, F.lit(60))),
    )
    return F.when(_col(ts).isNotNull(), F.concat(day, F.lit(" "), clock))


def format_time(ts: str | Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """A timestamp, or an ISO time text, in UTC and in a pattern of Spark's datetime letters.

    Parts that the pattern leaves out are dropped. The session's time zone plays no part for
    timestamps, nor for texts that name their zone.
    """
    micros = F.unix_micros(_col(ts).cast("timestamp")).cast("decimal(18,0)")
    since = F.make_dt_interval(secs=(micros / 1_000_000).cast("decimal(18,6)"))
    return F.date_format(F.lit("1970-01-01").cast("timestamp_ntz") + since, pattern)
