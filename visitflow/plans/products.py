"""Product reports: daily activity, rolling interactions, top products, pairs, bundles, prices,
catalog reconciliation and heavy-hitter SKUs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitflow import schemas
from visitflow.functions import utc_date
from visitflow.operators.dedupe import dedupe_visits
from visitflow.operators.visits import (
    CART_ACTION,
    PRODUCT_CLICK,
    QUICKVIEW,
    REMOVE_ACTION,
    interactions,
    purchases,
    unique_visits,
    visit_schema,
)
from visitflow.plans.conversion import unique_events
from visitflow.sources.tables import Sources
from visitflow.sources.workspace import Workspace


def sku_daily_activity(events: DataFrame) -> DataFrame:
    """Per UTC day and SKU: quick views, clicks, carts, removals and distinct visitors."""
    acts = (QUICKVIEW, PRODUCT_CLICK, CART_ACTION, REMOVE_ACTION)
    rows = events.where(F.col("item_sku").isNotNull() & F.col("event_action").isin(*acts))
    return rows.groupBy(utc_date("event_timestamp_utc").alias("day"), "item_sku").agg(
        F.count_if(F.col("event_action") == QUICKVIEW).alias("views"),
        F.count_if(F.col("event_action") == PRODUCT_CLICK).alias("clicks"),
        F.count_if(F.col("event_action") == CART_ACTION).alias("carts"),
        F.count_if(F.col("event_action") == REMOVE_ACTION).alias("removes"),
        F.count_distinct("visitor_id").alias("visitors"),
    )


def sku_daily_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return sku_daily_activity(unique_events(spark, data_dir))


def rolling_interactions(events: DataFrame, days: int = 7) -> DataFrame:
    """Per SKU and day with interactions: that day's count and the trailing ``days``-day sums.

    Events are first reduced to one row per (SKU, day), so the window sorts at most one row
    per day for each SKU however popular it is.
    """
    daily = interactions(events).groupBy("item_sku", utc_date("event_timestamp_utc").alias("day")).agg(
        F.count(F.lit(1)).alias("interactions")
    )
    w = Window.partitionBy("item_sku").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "day",
        "item_sku",
        "interactions",
        F.sum("interactions").over(w).cast("bigint").alias("interactions_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("active_days_7d"),
    )


def rolling_interactions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_interactions(unique_events(spark, data_dir))


def top_products_per_category(events: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` most interacted-with SKUs in each second-level category (ties by SKU)."""
    counts = (
        interactions(events)
        .where(F.col("item_category_l2").isNotNull())
        .groupBy(F.col("item_category_l2").alias("category"), "item_sku")
        .agg(F.count(F.lit(1)).alias("interactions"))
    )
    w = Window.partitionBy("category").orderBy(F.desc("interactions"), F.asc("item_sku"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("category", "rank", "item_sku", "interactions")
    )


def top_products_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products_per_category(unique_events(spark, data_dir, category=True))


def _visit_sets(rows: DataFrame) -> DataFrame:
    return rows.select("visitor_id", "visit_id", "item_sku").distinct()


def _frequent_pairs(sets: DataFrame, min_count: int) -> DataFrame:
    """(sku_a < sku_b) pairs found together in at least ``min_count`` visits.

    SKUs seen in fewer than ``min_count`` visits cannot be in such a pair, so they are
    dropped before pairing; the pairing itself is a join on the visit key.
    """
    support = sets.groupBy("item_sku").agg(F.count(F.lit(1)).alias("n"))
    frequent = support.where(F.col("n") >= min_count).select("item_sku")
    kept = sets.join(frequent, "item_sku", "left_semi")
    a = kept.select("visitor_id", "visit_id", F.col("item_sku").alias("sku_a"))
    b = kept.select("visitor_id", "visit_id", F.col("item_sku").alias("sku_b"))
    return a.join(b, ["visitor_id", "visit_id"]).where(F.col("sku_a") < F.col("sku_b"))


def co_viewed_pairs(events: DataFrame, min_visits: int = 3) -> DataFrame:
    """Unordered SKU pairs interacted with in the same visit in at least ``min_visits`` visits."""
    pairs = _frequent_pairs(_visit_sets(interactions(events)).checkpoint(), min_visits)
    return (
        pairs.groupBy("sku_a", "sku_b")
        .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("visitor_id").alias("users"))
        .where(F.col("visits") >= min_visits)
    )


def co_viewed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return co_viewed_pairs(unique_events(spark, data_dir), min_visits=3)


def _basket_links(events: DataFrame, min_both: int) -> tuple[DataFrame, DataFrame]:
    sets = _visit_sets(purchases(events)).checkpoint()
    pairs = _frequent_pairs(sets, min_both)
    both = pairs.groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("both")).where(F.col("both") >= min_both)
    return sets, both


def basket_pairs(events: DataFrame, min_both: int = 3) -> DataFrame:
    """Association rules between SKUs carted in the same visit: support, confidence, lift."""
    sets, both = _basket_links(events, min_both)
    n_visits = sets.select("visitor_id", "visit_id").distinct().count()
    singles = sets.groupBy("item_sku").agg(F.count(F.lit(1)).alias("n"))
    ordered = both.select(
        F.col("sku_a").alias("antecedent"), F.col("sku_b").alias("consequent"), "both"
    ).unionByName(both.select(F.col("sku_b").alias("antecedent"), F.col("sku_a").alias("consequent"), "both"))
    ante = singles.select(F.col("item_sku").alias("antecedent"), F.col("n").alias("n_ante"))
    cons = singles.select(F.col("item_sku").alias("consequent"), F.col("n").alias("n_cons"))
    rules = ordered.join(ante, "antecedent").join(cons, "consequent")
    confidence = F.col("both") / F.col("n_ante")
    return rules.select(
        "antecedent",
        "consequent",
        "both",
        confidence.alias("confidence"),
        (confidence / (F.col("n_cons") / F.lit(n_visits))).alias("lift"),
    )


def basket_pairs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_pairs(unique_events(spark, data_dir), min_both=3)


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Label every vertex of an undirected edge list (src, dst) with its component's smallest id.

    Min-label propagation: each round a vertex takes the smallest label among itself and its
    neighbours, until no label changes (at most the graph's diameter plus one rounds). Each
    round is a join and a grouped minimum; the labels are written to the workspace every
    round so the plan never grows with the round count.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = workspace.replace("cc_edges", both.distinct())
    labels = workspace.replace("cc_labels_0", both.select(F.col("src").alias("v")).distinct().withColumn("label", F.col("v")))
    i = 0
    while True:
        i += 1
        proposals = both.join(labels.withColumnRenamed("v", "dst"), "dst").select(
            F.col("src").alias("v"), "label"
        ).unionByName(labels)
        new = workspace.replace(f"cc_labels_{i}", proposals.groupBy("v").agg(F.min("label").alias("label")))
        changed = new.join(labels.withColumnRenamed("label", "old"), "v").where(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    return labels


def basket_bundles(events: DataFrame, workspace: Workspace, min_both: int = 3) -> DataFrame:
    """Bundles: SKUs connected through chains of pairs carted together in ``min_both`` visits."""
    _, both = _basket_links(events, min_both)
    labels = connected_components(both.select(F.col("sku_a").alias("src"), F.col("sku_b").alias("dst")), workspace)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("bundle_size"))
    return labels.join(sizes, "label").select(
        F.col("v").alias("item_sku"), F.col("label").alias("bundle"), "bundle_size"
    )


def basket_bundles_report(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    ws = workspace or Workspace.for_run(spark, "basket_bundles")
    return basket_bundles(unique_events(spark, data_dir), ws, min_both=3)


def _product_rows(sessions: DataFrame) -> DataFrame:
    return sessions.select(F.explode("hits").alias("h")).select(F.explode("h.product").alias("p"))


def price_variants(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per SKU in hits: distinct prices, their range, the list price and off-list entries."""
    products = _product_rows(dedupe_visits(sessions)).select(
        F.col("p.productSKU").alias("item_sku"), F.col("p.productPrice").alias("price")
    ).where(F.col("item_sku").isNotNull())
    lists = (
        catalog.select(F.col("sku").alias("item_sku"), F.col("list_price_micros").alias("list_price"))
    )
    tagged = products.join(lists, "item_sku", "left")
    return tagged.groupBy("item_sku").agg(
        F.count_distinct("price").alias("prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.first("list_price", ignorenulls=True).alias("list_price"),
        F.count_if(
            F.col("price").isNotNull() & F.col("list_price").isNotNull() & (F.col("price") != F.col("list_price"))
        ).alias("off_list"),
    )


def price_variants_report(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    sessions = src.sessions(visit_schema({"hits": {"product": ["productSKU", "productPrice"]}}))
    return price_variants(sessions, src.catalog())


def catalog_reconciliation(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """SKUs of hits against the catalog: ok, never_seen, variant (of a catalog SKU) or unknown."""
    seen = (
        _product_rows(sessions)
        .select(F.col("p.productSKU").alias("sku"))
        .where(F.col("sku").isNotNull())
        .distinct()
        .withColumn("in_hits", F.lit(True))
    )
    known = catalog.select("sku").where(F.col("sku").isNotNull()).distinct().withColumn("in_catalog", F.lit(True))
    both = seen.join(known, "sku", "full").select(
        "sku",
        F.coalesce("in_hits", F.lit(False)).alias("in_hits"),
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
    )
    normal = F.upper(F.trim(F.col("sku")))
    canon = (
        known.groupBy(normal.alias("norm")).agg(F.min("sku").alias("match"))
    )
    tagged = both.withColumn("norm", normal).join(canon, "norm", "left")
    status = (
        F.when(F.col("in_hits") & F.col("in_catalog"), F.lit("ok"))
        .when(F.col("in_catalog"), F.lit("never_seen"))
        .when(F.col("match").isNotNull(), F.lit("variant"))
        .otherwise(F.lit("unknown"))
    )
    canonical = (
        F.when(F.col("in_catalog"), F.col("sku")).when(F.col("match").isNotNull(), F.col("match"))
    )
    return tagged.select("sku", "in_hits", "in_catalog", status.alias("status"), canonical.alias("canonical_sku"))


def catalog_reconciliation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    sessions = src.sessions(schemas.narrow(schemas.SESSIONS, {"hits": {"product": ["productSKU"]}}))
    return catalog_reconciliation(sessions, src.catalog())


def top_skus(sessions: DataFrame, min_share: float = 0.01, error: float = 0.0025) -> DataFrame:
    """SKUs holding at least ``min_share`` of product entries, with approximate entry counts.

    Spark's frequent-items sketch counts in bounded memory. Keys whose estimate is at least
    ``min_share - error`` of the total are reported, so every key at ``min_share`` appears and
    none below ``min_share - 2 * error`` does.
    """
    entries = F.flatten(F.transform("hits", lambda h: F.coalesce(h["product"]["productSKU"], F.array())))
    products = unique_visits(sessions, {"skus": entries}).select(F.explode("skus").alias("item_sku"))
    most = int(1 / (min_share - 2 * error))
    found = products.where(F.col("item_sku").isNotNull()).agg(
        F.expr(f"approx_top_k(item_sku, {most}, {int(8 / error)})").alias("top"), F.count("*").alias("total")
    )
    return (
        found.select("total", F.explode("top").alias("t"))
        .where(F.col("t.count") >= (min_share - error) * F.col("total"))
        .select(F.col("t.item").alias("item_sku"), F.col("t.count").alias("estimated_entries"))
    )


def top_skus_report(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = Sources(spark, data_dir).sessions(visit_schema({"hits": {"product": ["productSKU"]}}))
    return top_skus(sessions)
