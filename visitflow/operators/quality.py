"""Data-quality checks: repeats, missing values, validation verdicts, profiles, visit rules.

Each check is one aggregation over its input (one pass, partial aggregates on the map side)
whose single summary row is unpivoted into report rows; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def repeat_summary(df: DataFrame, table_name: str) -> DataFrame:
    """One row: rows, rows distinct over all columns (null equal to null), and the repeats."""
    counts = df.groupBy(*[_q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    return counts.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("duplicated_rows"),
    )


def _is_missing(df: DataFrame, name: str) -> Column:
    c = _q(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def validate(df: DataFrame, required_columns: list[str] | None = None) -> DataFrame:
    """Check a frame before loading it: every failed check reported, plus a verdict.

    Rows: ``required:NAME`` per required column (passes when present), ``missing:NAME`` per
    column (passes when no value is null, or NaN in a floating column, with the failing row
    count), and ``verdict`` (passes when all others pass; counts the failed checks). An
    empty frame passes.
    """
    required_columns = required_columns or []
    present = set(df.columns)
    counts = df.agg(
        *[F.count_if(_is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(df.columns)],
        F.lit(0).alias("__dummy"),
    )
    entries = [
        F.struct(F.lit(f"required:{c}").alias("check"), F.lit(c in present).alias("passed"), F.lit(0).cast("bigint").alias("failed_rows"))
        for c in required_columns
    ]
    for i, c in enumerate(df.columns):
        n = F.col(f"m{i}").cast("bigint")
        entries.append(F.struct(F.lit(f"missing:{c}").alias("check"), (n == 0).alias("passed"), n.alias("failed_rows")))
    checks = counts.select(F.explode(F.array(*entries)).alias("c")).select("c.*") if entries else None
    if checks is None:
        return counts.select(F.lit("verdict").alias("check"), F.lit(True).alias("passed"), F.lit(0).cast("bigint").alias("failed_rows"))
    failed = F.count_if(~F.col("passed")).cast("bigint")
    verdict = checks.agg(F.lit("verdict").alias("check"), (failed == 0).alias("passed"), failed.alias("failed_rows"))
    return checks.unionByName(verdict)


def missing_values(df: DataFrame) -> DataFrame:
    """Per column: nulls, exact '' values, all rows, and whether any value is null."""
    aggs = [F.count(F.lit(1)).alias("__total")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(_q(c).isNull()).alias(f"n{i}"))
        if isinstance(df.schema[c].dataType, StringType):
            aggs.append(F.count_if(_q(c) == "").alias(f"e{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"e{i}"))
    summary = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").cast("bigint").alias("nulls"),
            F.col(f"e{i}").cast("bigint").alias("empties"),
            F.col("__total").cast("bigint").alias("total_rows"),
            (F.col(f"n{i}") > 0).alias("any_missing"),
        )
        for i, c in enumerate(df.columns)
    ]
    return summary.select(F.explode(F.array(*entries)).alias("c")).select("c.*")


def value_bytes(c: Column, dtype: DataType) -> Column:
    """Logical size of a value: UTF-8 bytes of text, fixed widths for numbers and times.

    Structs and arrays sum their non-null leaves; a null value is 0 bytes.
    """
    if isinstance(dtype, StringType):
        size = F.octet_length(c).cast("bigint")
    elif isinstance(dtype, (LongType, DoubleType, TimestampType, TimestampNTZType)):
        size = F.lit(8).cast("bigint")
    elif isinstance(dtype, (IntegerType, DateType, FloatType)):
        size = F.lit(4).cast("bigint")
    elif isinstance(dtype, BooleanType):
        size = F.lit(1).cast("bigint")
    elif isinstance(dtype, StructType):
        parts = [value_bytes(c.getField(f.name), f.dataType) for f in dtype.fields]
        size = parts[0] if parts else F.lit(0).cast("bigint")
        for p in parts[1:]:
            size = size + p
    elif isinstance(dtype, ArrayType):
        elem = dtype.elementType
        size = F.aggregate(c, F.lit(0).cast("bigint"), lambda acc, x: acc + value_bytes(x, elem))
    elif isinstance(dtype, MapType):
        size = F.aggregate(
            F.map_entries(c), F.lit(0).cast("bigint"),
            lambda acc, e: acc + value_bytes(e["key"], dtype.keyType) + value_bytes(e["value"], dtype.valueType),
        )
    else:
        size = F.octet_length(c.cast("string")).cast("bigint")
    return F.when(c.isNotNull(), size).otherwise(F.lit(0).cast("bigint"))


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, top-level columns and logical data size of a table, in one pass."""
    size = F.lit(0).cast("bigint")
    for f in df.schema.fields:
        size = size + value_bytes(_q(f.name), f.dataType)
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("data_bytes"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "rows",
        F.lit(len(df.columns)).alias("columns"),
        "data_bytes",
        (F.col("data_bytes") / F.lit(1_048_576)).alias("data_mb"),
    )


# The shop's six event actions, spelled as the tracking plan defines them.
CANONICAL_ACTIONS = (
    "Quickview Click",
    "Product Click",
    "Add to Cart",
    "Remove from Cart",
    "Promotion Click",
    "Onsite Click",
)


def visit_rule_flags() -> dict[str, Column]:
    """Structural rules of an exported visit, each a boolean that is true when broken."""
    hits = F.col("hits")
    canonical = F.array(*[F.lit(a) for a in CANONICAL_ACTIONS])
    folded = F.array(*[F.lit(a.lower()) for a in CANONICAL_ACTIONS])

    def bad_action(h: Column) -> Column:
        a = h["eventInfo"]["eventAction"]
        return (
            (h["type"] == "EVENT")
            & ~F.coalesce(F.array_contains(canonical, a), F.lit(False))
            & F.coalesce(F.array_contains(folded, F.lower(F.trim(a))), F.lit(False))
        )

    def bad_sku(p: Column) -> Column:
        s = p["productSKU"]
        return F.coalesce((s != F.trim(s)) | (s != F.upper(s)), F.lit(False))

    def null_price(p: Column) -> Column:
        return ~F.coalesce(p["isImpression"], F.lit(False)) & p["productPrice"].isNull()

    return {
        "action_spelling": F.coalesce(F.exists(hits, bad_action), F.lit(False)),
        "hit_order": F.coalesce(
            F.exists(F.transform(hits, lambda h, i: ~F.coalesce(h["hitNumber"] == i + 1, F.lit(False))), lambda x: x),
            F.lit(False),
        ),
        "no_hits": F.coalesce(F.size(hits) == 0, F.lit(False)),
        "null_hits": hits.isNull(),
        "null_price": F.coalesce(
            F.exists(hits, lambda h: F.exists(h["product"], null_price)), F.lit(False)
        ),
        "sku_spelling": F.coalesce(F.exists(hits, lambda h: F.exists(h["product"], bad_sku)), F.lit(False)),
        "type_spelling": F.coalesce(F.exists(hits, lambda h: h["type"] != F.upper(h["type"])), F.lit(False)),
    }


def with_failed_rules(sessions: DataFrame) -> DataFrame:
    """Visits with ``rules``: the names of the rules they break, sorted; empty when clean."""
    flags = visit_rule_flags()
    names = sorted(flags)
    rules = F.filter(
        F.array(*[F.when(flags[n], F.lit(n)) for n in names]), lambda x: x.isNotNull()
    )
    return sessions.withColumn("rules", rules)
