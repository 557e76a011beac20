"""Column expressions shared by the jobs: text parsing, UTC calendar math, key text."""

from visitflow.functions.parsing import (
    NUMBER_COLUMNS,
    empty_to_null,
    number_failed,
    parse_number,
    parse_zoned_timestamp,
)
from visitflow.functions.times import (
    epoch_seconds,
    local_date_from_seconds,
    local_hour_from_seconds,
    utc_date,
    utc_date_from_seconds,
    utc_text,
    week_start,
)
from visitflow.functions.text import category_level, key_text

__all__ = [
    "NUMBER_COLUMNS",
    "category_level",
    "empty_to_null",
    "epoch_seconds",
    "key_text",
    "local_date_from_seconds",
    "local_hour_from_seconds",
    "number_failed",
    "parse_number",
    "parse_zoned_timestamp",
    "utc_date",
    "utc_date_from_seconds",
    "utc_text",
    "week_start",
]
