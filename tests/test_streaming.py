"""Streams resume after a stop without losing or repeating rows."""

import os

import pyarrow.parquet as pq

from helpers import bag
from visitflow import schemas
from visitflow.operators import orders as o
from visitflow.operators.flatten import flatten_sessions
from visitflow.sources.tables import read_sessions, read_transactions
from visitflow.streaming import loads


def _split(src: str, folder: str, parts: int) -> list[str]:
    """Copy a Parquet table into ``parts`` files in arrival order (the row order of the table)."""
    table = pq.read_table(src)
    n = table.num_rows
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append((path, piece))
    return paths


def test_flatten_stream_restarts(spark, sf001, workspace, tmp_path):
    landing = str(tmp_path / "landing")
    pieces = _split(os.path.join(sf001, "ga_sessions.parquet"), landing, 3)
    for path, piece in pieces[:2]:
        pq.write_table(piece, path)
    loads.finish(loads.start_sessions_flatten(spark, landing, workspace))
    pq.write_table(pieces[2][1], pieces[2][0])
    loads.finish(loads.start_sessions_flatten(spark, landing, workspace))
    loads.finish(loads.start_sessions_flatten(spark, landing, workspace))
    got = workspace.read("events_unnest").drop("shard_date")
    want = flatten_sessions(read_sessions(spark, os.path.join(sf001, "ga_sessions.parquet"), schemas.FLATTEN_SESSIONS))
    assert bag(got.select(*want.columns).collect()) == bag(want.collect())


def test_cart_revenue_stream_restarts(spark, sf001, workspace, tmp_path):
    landing = str(tmp_path / "landing_tx")
    pieces = _split(os.path.join(sf001, "transactions.parquet"), landing, 2)
    pq.write_table(pieces[0][1], pieces[0][0])
    loads.finish(loads.start_cart_revenue(spark, landing, workspace))
    pq.write_table(pieces[1][1], pieces[1][0])
    loads.finish(loads.start_cart_revenue(spark, landing, workspace))
    got = workspace.read("orders").select("order_date", "order_id", "user_id", "revenue_sum")
    want = o.build_orders(read_transactions(spark, os.path.join(sf001, "transactions.parquet")))
    assert bag(got.collect()) == bag(want.collect())


def test_replayed_batch_replaces_its_output(spark, workspace):
    write = loads.batch_writer(workspace, {"t": lambda b: b})
    batch = spark.createDataFrame([(1,), (2,)], "a long")
    write(batch, 0)
    write(batch, 0)
    write(batch, 1)
    assert loads.read_batches(workspace, "t").count() == 4
