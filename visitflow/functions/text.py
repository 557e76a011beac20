"""Text helpers: category path levels and canonical key text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def category_level(path: str | Column, level: int) -> Column:
    """The level-th (1-based) part of a '/'-separated category path.

    Null when the path is null or has fewer parts; an empty part stays ''. So 'A/B/' has
    level 3 '' and level 4 null, and '' has level 1 ''.
    """
    return F.get(F.split(_col(path), "/"), level - 1)


def key_text(c: str | Column, data_type: DataType | None = None) -> Column:
    """A join key as canonical text: integers in plain decimal, text unchanged, null kept.

    Whole floating values go through decimal so 1501583974.0 reads '1501583974', not
    '1.501583974E9'; text keys are compared exactly, so '007' never equals 7.
    """
    col = _col(c)
    if isinstance(data_type, (DoubleType, FloatType)):
        whole = F.when(col == F.floor(col), col.cast(DecimalType(38, 0)).cast("string"))
        return F.coalesce(whole, col.cast("string"))
    if isinstance(data_type, DecimalType) and data_type.scale == 0:
        return col.cast("string")
    return col.cast("string")
