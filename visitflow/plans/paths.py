"""The orders in which visitors look at products before their first cart.

A visitor's path lists each product once, so it is never longer than the catalog, however active the
visitor is. Common sequences are mined from the paths that led to a cart; equal paths of all visitors
are then counted together against these sequences, one step longer at a time.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.operators.visits import CART_ACTION, INTERACTION_ACTIONS, is_event_hit, unique_visits, visit_schema
from visitflow.sources.tables import Sources
from visitflow.sources.workspace import Workspace

PATH_VISITS = visit_schema({"hits": {"eventInfo": ["eventAction"], "product": ["productSKU"]}})
MIN_BUYERS = 5
MIN_SHARE = 0.001
LONGEST = 2**31 - 1


def visitor_paths(sessions: DataFrame) -> DataFrame:
    """(user_id, buyer, path): the SKUs each visitor looked at before the first cart, first looks first.

    Visitors without a cart keep all they looked at. A path may be empty.
    """

    def looks(h: Column, at: Column) -> Column:
        skus = F.transform(F.coalesce(h["product"], F.array()), lambda p: p["productSKU"])
        rows = F.transform(skus, lambda sku, place: F.struct(at.alias("hit"), place.alias("place"), sku.alias("sku")))
        wanted = is_event_hit(h) & h["eventInfo"]["eventAction"].isin(*INTERACTION_ACTIONS)
        return F.when(wanted, F.filter(rows, lambda r: r["sku"].isNotNull())).otherwise(F.filter(rows, lambda r: F.lit(False)))

    carts = F.transform("hits", lambda h: is_event_hit(h, CART_ACTION))
    visits = unique_visits(
        sessions,
        {
            "looks": F.flatten(F.transform("hits", looks)),
            "cart_hit": (F.array_position(carts, True) - 1).cast("int"),
        },
    )
    visits = visits.select(F.col("fullVisitorId").alias("user_id"), "visitStartTime", "visitId", "looks", "cart_hit").checkpoint()
    when = ["visitStartTime", "visitId"]
    first_cart = visits.groupBy("user_id").agg(
        F.min(F.when(F.col("cart_hit") >= 0, F.struct(*when, F.col("cart_hit").alias("hit")))).alias("cart")
    )
    first_looks = (
        visits.select("user_id", *when, F.explode("looks").alias("l"))
        .groupBy("user_id", "l.sku")
        .agg(F.min(F.struct(*when, "l.hit", "l.place")).alias("at"))
    )
    before = F.col("cart").isNull() | (F.struct("at.visitStartTime", "at.visitId", "at.hit") < F.col("cart"))
    paths = first_looks.join(first_cart, "user_id").where(before).groupBy("user_id")
    paths = paths.agg(F.array_sort(F.collect_list(F.struct("at", "sku")))["sku"].alias("path"))
    return first_cart.join(paths, "user_id", "left").select(
        "user_id", F.col("cart").isNotNull().alias("buyer"), F.coalesce("path", F.array().cast("array<string>")).alias("path")
    )


def count_containing(paths: DataFrame, sequences: DataFrame, work: Workspace) -> DataFrame:
    """(steps, visitors): how many of ``paths`` (path, n) contain each of ``sequences`` (steps).

    Every beginning of a listed sequence must be listed too. A path holds a SKU once, so a sequence
    has one place in it at most, and what follows that place decides about longer ones.
    """
    steps = sequences.select(F.col("steps").alias("longer"), F.element_at("steps", -1).alias("sku"))
    steps = steps.withColumn("steps", F.slice("longer", F.lit(1), F.size("longer") - 1))
    opening = steps.where(F.size("longer") == 1).select("sku", F.col("longer").alias("steps"))
    found = paths.select("n", "path", F.posexplode("path").alias("at", "sku")).join(opening, "sku")
    rest = F.slice("path", F.col("at") + 2, F.greatest(F.size("path"), F.lit(1)))
    found = found.select("steps", "n", rest.alias("rest"))
    following = steps.where(F.size("longer") > 1).groupBy("steps").agg(F.collect_list(F.struct("sku", "longer")).alias("next"))
    longest = sequences.agg(F.max(F.size("steps"))).first()[0] or 0
    counts = None
    for length in range(1, longest + 1):
        found = work.replace(f"containing_{length}", found)
        own = found.groupBy("steps").agg(F.sum("n").alias("visitors"))
        counts = own if counts is None else counts.union(own)
        possible = F.filter("next", lambda s: F.array_contains(F.col("rest"), s["sku"]))
        found = found.join(following, "steps").select("n", "rest", F.explode(possible).alias("s"))
        after = F.slice("rest", F.array_position("rest", F.col("s.sku")).cast("int") + 1, F.size("rest"))
        found = found.select(F.col("s.longer").alias("steps"), "n", after.alias("rest"))
    return counts if counts is not None else sequences.select("steps", F.lit(0).cast("long").alias("visitors"))


def paths_to_cart(
    sessions: DataFrame, work: Workspace, min_buyers: int = MIN_BUYERS, min_share: float = MIN_SHARE
) -> DataFrame:
    """(steps, buyers, visitors, rate) of every sequence of SKUs common before a first cart.

    Common means: in the paths of ``min_buyers`` visitors with a cart and of ``min_share`` of them.
    """
    paths = work.replace("paths", visitor_paths(sessions))
    led = paths.where("buyer")
    buyers = led.count()
    least = max(min_buyers, -(-buyers * round(min_share * 1_000_000) // 1_000_000))
    if buyers < least:
        common = work.spark.createDataFrame([], "steps array<string>, buyers bigint")
    else:
        miner = PrefixSpan(minSupport=(least - 0.5) / buyers, maxPatternLength=LONGEST)
        sets = led.select(F.transform("path", lambda sku: F.array(sku)).alias("sequence"))
        mined = miner.findFrequentSequentialPatterns(sets)
        common = mined.select(F.flatten("sequence").alias("steps"), F.col("freq").alias("buyers"))
    common = work.replace("common", common)
    alike = paths.groupBy("path").agg(F.count("*").alias("n"))
    visitors = count_containing(alike, common, work)
    return common.join(visitors, "steps").withColumn("rate", F.col("buyers") / F.col("visitors"))


def paths_to_cart_report(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    work = workspace or Workspace.for_run(spark, "paths_to_cart")
    return paths_to_cart(Sources(spark, data_dir).sessions(PATH_VISITS), work)
