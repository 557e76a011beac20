"""How far each export day's values moved from the week before, to catch broken exports early.

Each day's values of a measure are kept as a count and a quantile sketch. Sketches of seven days merge
into that of the week, so no values are sorted and a day of any size is a row of some kilobytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow import schemas
from visitflow.sources.tables import Sources

# With 2,000 kept values a share is off by about 0.002; reading curves in steps of 0.005 adds as much.
SKETCH_VALUES = 2_000
STEPS = 200
DRIFT_VISITS = schemas.narrow(
    schemas.SESSIONS,
    {
        "date": None,
        "hits": {
            "time": None,
            "transaction": ["transactionRevenue"],
            "product": ["productPrice", "productQuantity"],
        },
    },
)


def export_values(sessions: DataFrame) -> DataFrame:
    """(date, measure, value): one row for each exported visit, hit or product that has the measure."""

    def each(rows: Column, measure: str, value) -> Column:
        return F.transform(rows, lambda r: F.struct(F.lit(measure).alias("measure"), value(r).cast("long").alias("value")))

    hits = F.coalesce("hits", F.array())
    products = F.flatten(F.transform(hits, lambda h: F.coalesce(h["product"], F.array())))
    values = F.concat(
        each(F.array(F.size(hits)), "hits", lambda n: n),
        each(hits, "hit_time", lambda h: h["time"]),
        each(hits, "revenue", lambda h: h["transaction"]["transactionRevenue"]),
        each(products, "price", lambda p: p["productPrice"]),
        each(products, "quantity", lambda p: p["productQuantity"]),
    )
    return sessions.select("date", F.explode(values).alias("v")).select("date", "v.*")


def _curve(sketch: str) -> Column:
    """Values that each further step of the sketched ones doesn't exceed; null if there are none."""
    steps = F.array(*[F.lit(k / STEPS) for k in range(1, STEPS + 1)])
    return F.when(F.kll_sketch_get_n_bigint(sketch) > 0, F.kll_sketch_get_quantile_bigint(sketch, steps))


def _largest_gap(one: str, other: str) -> Column:
    """The largest difference between the shares of two curves up to any value; null if one is."""

    def gap(x: Column) -> Column:
        below = [F.size(F.filter(curve, lambda q: q <= x)) for curve in (one, other)]
        return F.abs(below[0] - below[1]) / STEPS

    return F.array_max(F.transform(F.array_union(one, other), gap))


def export_drift(sessions: DataFrame) -> DataFrame:
    """Per export day and measure: entries, the share missing, and both against the seven days before.

    ``distance`` is the largest difference between the shares of values up to any bound.
    """
    daily = (
        export_values(sessions)
        .groupBy("date", "measure")
        .agg(
            F.count("*").alias("entries"),
            F.count_if(F.col("value").isNull()).alias("missing"),
            F.kll_sketch_agg_bigint("value", F.lit(SKETCH_VALUES)).alias("sketch"),
        )
    )
    day = F.to_date("date", "yyyyMMdd")
    later = F.transform(F.sequence(F.date_add(day, 1), F.date_add(day, 7)), lambda d: F.date_format(d, "yyyyMMdd"))
    before = (
        daily.withColumn("date", F.explode(later))
        .groupBy("date", "measure")
        .agg(
            (F.sum("missing") / F.sum("entries")).alias("missing_before"),
            F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_VALUES)).alias("sketch_before"),
        )
    )
    both = daily.join(before, ["date", "measure"], "left")
    both = both.withColumns({"curve": _curve("sketch"), "curve_before": _curve("sketch_before")})
    return both.select(
        "date",
        "measure",
        "entries",
        (F.col("missing") / F.col("entries")).alias("missing_share"),
        "missing_before",
        _largest_gap("curve", "curve_before").alias("distance"),
    )


def export_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_drift(Sources(spark, data_dir).sessions(DRIFT_VISITS))
