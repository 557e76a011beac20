"""Sinks: all-text tables appended by column name, and CSV folders that read back exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from visitflow.functions import utc_text
from visitflow.sources.workspace import Workspace


def lower_names(df: DataFrame) -> DataFrame:
    """Lower-case every column name; two names equal once lower-cased are an error."""
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"column names collide once lower-cased: {df.columns}")
    return df.toDF(*lowered)


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text: whole-second UTC times, ISO dates, plain integers, NaN as null."""
    cols: list[Column] = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        t = field.dataType
        if isinstance(t, TimestampType):
            v = utc_text(c)
        elif isinstance(t, TimestampNTZType):
            v = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        elif isinstance(t, DateType):
            v = c.cast("string")
        elif isinstance(t, (DoubleType, FloatType)):
            v = F.when(~F.isnan(c), c.cast("string"))
        elif isinstance(t, BooleanType):
            v = F.when(c, F.lit("true")).when(~c, F.lit("false"))
        else:
            v = c.cast("string")
        cols.append(v.alias(field.name))
    return df.select(*cols)


def text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def append_text_table(ws: Workspace, table: str, df: DataFrame) -> DataFrame:
    """Append ``df`` to an all-text table by column name, creating the table if absent.

    Names are lower-cased and values written as text. Table columns the frame lacks get null;
    a frame column the table lacks is an error. A second write appends the rows again.
    Returns the text rows that were written. Write failures raise.
    """
    text = as_text(lower_names(df))
    if ws.exists(table):
        existing = ws.read(table).columns
        extra = [c for c in text.columns if c not in existing]
        if extra:
            raise ValueError(f"table {table} has no columns {extra}")
        text = text.select(
            *[F.col(c) if c in text.columns else F.lit(None).cast("string").alias(c) for c in existing]
        )
    ws.append(table, text)
    return text


# CSV options that keep every value intact on read-back: quotes doubled, edge spaces kept,
# embedded line breaks allowed, null as an empty unquoted field and '' as a quoted one.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}
# On read, an unquoted empty field becomes the null marker and then null, while a quoted
# empty field stays ''. The marker is a control character that text values never hold.
CSV_NULL_MARKER = "\u0000"
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": CSV_NULL_MARKER,
    "emptyValue": "",
    "mode": "FAILFAST",
}


# A file whose values may hold line breaks is read by one task, so no file gets more rows than this.
CSV_FILE_ROWS = 1_000_000


def export_csv(df: DataFrame, path: str, append: bool = False) -> None:
    """Write a folder of CSV files, each with a header line; overwrite or add files.

    Values are written as text first (times 'yyyy-MM-dd HH:mm:ss' UTC). Append adds new part
    files and never rewrites earlier ones. Failures raise.
    """
    text = as_text(df)
    writer = text.write.mode("append" if append else "overwrite").option("maxRecordsPerFile", CSV_FILE_ROWS)
    writer.options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_export(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV export back as text columns."""
    return spark.read.schema(text_schema(columns)).options(**CSV_READ_OPTIONS).csv(path)
