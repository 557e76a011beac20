"""Journey reports, key repair and cart reminders: against SQL, and against rows worked by hand."""

import os

import pyarrow.parquet as pq
import pytest

import made_up
from helpers import assert_same_bag, bag
from made_up import hit
from visitflow.plans import journeys, journeys_sql as js, key_repair, tables
from visitflow.sources.workspace import Workspace
from visitflow.streaming import reminders
from visitflow.streaming.loads import finish

CASES = {
    "price_drops": (journeys.price_drops_report, js.PRICE_DROPS_SQL),
    "channel_lift": (journeys.channel_lift_report, js.CHANNEL_LIFT_SQL),
    "purchases": (journeys.purchase_journeys_report, js.PURCHASE_JOURNEYS_SQL),
    "campaigns": (journeys.campaign_value_report, js.CAMPAIGN_VALUE_SQL),
    "repaired_export": (key_repair.repaired_export, js.REPAIRED_EXPORT_SQL),
    "reminders": (reminders.cart_reminders_stream, js.CART_REMINDERS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_statement(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_bag(job(spark, sf001), sql, sf001)


def test_journey_of_one_purchase(spark):
    look, cart = "Product Click", "Add to Cart"
    visits = made_up.visits(
        spark,
        [
            ("a", 0, "ads", [hit(1, look, "x"), hit(2, look, "x"), hit(3, look, "y")]),
            ("a", 5000, "mail", [hit(0, look, "x"), hit(1, cart, "x"), hit(1, "", "x", order="t1"), hit(2, look, "x")]),
            ("b", 9000, None, [hit(0, look, "x", price=7), hit(5, "", "z", order="t2")]),
            ("c", 10, "ads", None),
        ],
    )
    got = {r.transaction_id: r for r in journeys.purchase_journeys(visits).collect()}
    one, two = got["t1"], got["t2"]
    assert (one.interactions, one.visits, one.first_source) == (3, 2, "ads")
    assert (one.order_time - one.first_interaction).total_seconds() == 5000
    assert one.first_cart == one.order_time
    assert (two.item_sku, two.interactions, two.visits, two.first_interaction, two.first_cart) == ("z", 0, 0, None, None)

    lift = {(r.item_sku, r.source): (r.viewers, r.buyers, r.lift) for r in journeys.channel_lift(visits).collect()}
    assert lift == {("x", "ads"): (1, 1, 2.0), ("x", "mail"): (1, 1, 2.0), ("x", None): (1, 0, 0.0), ("y", "ads"): (1, 0, None)}
    assert journeys.price_drops(visits).collect() == []  # only "a" saw the higher price, and carted the product

    worth = {(r.campaign, r.week): (r.visitors, r.buyers, r.revenue) for r in journeys.campaign_value(visits).collect()}
    assert worth[("ads", 0)] == (2, 1, 10) and worth[("ads", 1)] == (2, 0, 0) and worth[(None, 0)] == (1, 1, 10)


def test_repairing_twice_changes_nothing_and_feeds_the_order_jobs(spark, sf01, workspace):
    once = key_repair.repaired_export(spark, sf01, workspace)
    visits = spark.read.parquet(os.path.join(sf01, "ga_sessions.parquet"))
    again = key_repair.repair_visitor_keys(once.drop("key_status"), visits)
    assert bag(again.drop("key_status").collect()) == bag(once.drop("key_status").collect())
    assert once.where("key_status = 'repaired'").count() > 0
    assert again.where("key_status = 'repaired'").count() == 0
    assert tables.orders_table(spark, workspace.root).count() > 0


def test_late_order_withdraws_its_reminder(spark, workspace):
    write = reminders.reminder_writer(workspace, 86_400)
    cart = made_up.visits(spark, [("a", 0, "ads", [hit(5, "Add to Cart", "x")]), ("b", 0, "ads", [hit(5, "Add to Cart", "x")])])
    write(cart, 0)
    assert {r.user_id for r in reminders.due_reminders(workspace).collect()} == {"a", "b"}
    write(made_up.visits(spark, [("a", 86_405, None, [hit(0, "", "x", order="t")]), ("b", 86_405, None, [hit(1, "", "x", order="u")])]), 1)
    write(cart, 2)  # exported again
    assert [(r.user_id, r.items) for r in reminders.due_reminders(workspace).collect()] == [("b", 1)]


def test_reminders_do_not_depend_on_order_or_restarts(spark, sf001, tmp_path):
    table = pq.read_table(os.path.join(sf001, "ga_sessions.parquet"))
    half, found = table.num_rows // 2, []
    for name, pieces in {"early": (table[:half], table[half:]), "late": (table[half:], table[:half])}.items():
        ws, landing = Workspace.for_run(spark, name), tmp_path / name
        landing.mkdir()
        for i, piece in enumerate(pieces):
            pq.write_table(piece, landing / f"{i}.parquet")
            finish(reminders.start_cart_reminders(spark, str(landing), ws))
        found.append(bag(reminders.due_reminders(ws).collect()))
    assert found[0] == found[1] and found[0]
