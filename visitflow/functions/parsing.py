"""Parsing rules for the order-side text export.

Every column of the export is text. Times carry a zone and numbers are integer micros written
as text, sometimes with a `.0` or padding. These expressions type them without any Python
code, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zoned time texts: wall time, optional fraction of 1-6 digits, one space, a zone.
TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(\.(\d{1,6}))? (UTC|PDT|[+-]\d{2}:\d{2})\z"

# Zone names the export uses, with their fixed offsets. PDT is the shop's UTC-7.
ZONE_OFFSETS = {"UTC": "+00:00", "PDT": "-07:00"}

# Integer text: optional sign, digits, optionally a fraction made only of zeros.
NUMBER_PATTERN = r"^-?[0-9]+(\.0+)?\z"

# Export columns that hold integer micros or keys written as text.
NUMBER_COLUMNS = ("item_price", "item_quantity", "transaction_revenue_currency", "visit_id")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_zoned_timestamp(c: str | Column) -> Column:
    """Zoned time text to a UTC instant; null for anything that is not a real time.

    Accepts ``YYYY-MM-DD HH:MM:SS[.f{1,6}] ZONE`` with zone ``UTC``, ``PDT`` (UTC-7) or
    ``+HH:MM``/``-HH:MM``. Impossible dates and junk give null instead of failing the job.
    """
    text = _col(c)
    # Once the text matches the pattern its parts sit at fixed places, so plain string
    # functions cut them out and the pattern runs once per value.
    wall = F.substring(text, 1, 19)
    zone = F.substring_index(text, " ", -1)
    fraction = F.when(
        F.substring(text, 20, 1) == ".",
        text.substr(F.lit(21), F.length(text) - F.lit(21) - F.length(zone)),
    ).otherwise(F.lit(""))
    offset = F.when(zone == "UTC", F.lit(ZONE_OFFSETS["UTC"])).when(
        zone == "PDT", F.lit(ZONE_OFFSETS["PDT"])
    ).otherwise(zone)
    normal = F.concat(wall, F.lit("."), F.rpad(fraction, 6, "0"), offset)
    parsed = F.try_to_timestamp(normal, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX"))
    return F.when(text.rlike(TIME_PATTERN), parsed)


def parse_number(c: str | Column) -> Column:
    """Integer text to bigint: trimmed, optional '-', digits, optional all-zero fraction.

    Anything else, the empty string included, gives null; so does a value beyond bigint.
    """
    text = F.trim(_col(c))
    whole = F.regexp_extract(text, r"^(-?[0-9]+)", 1)
    return F.when(text.rlike(NUMBER_PATTERN), whole.try_cast("bigint"))


def number_failed(c: str | Column) -> Column:
    """True when the text was present (not null, not '') but is not an integer."""
    text = _col(c)
    return (text.isNotNull() & (text != "") & parse_number(text).isNull())


def empty_to_null(c: str | Column) -> Column:
    """'' becomes null; every other text stays exactly as written."""
    text = _col(c)
    return F.when(text != "", text)
