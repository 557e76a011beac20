"""Readers for the raw inputs.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``), which may be a
single file, a folder of files, or a folder partitioned by shard date. Visits are read with the
declared nested schema so nothing is inferred and unused nested fields can be pruned.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from visitflow import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_sessions(spark: SparkSession, path: str, schema: StructType = schemas.SESSIONS) -> DataFrame:
    """Nested visits: one row per exported visit with its hits and products.

    Pass a narrower ``schema`` (see ``schemas.narrow``) to read only the nested fields a job
    uses; Spark does not prune fields below two levels of arrays on its own.
    """
    return spark.read.schema(schema).parquet(path)


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """The order-side export: twenty text columns, one row per (event hit, product)."""
    return spark.read.schema(schemas.TRANSACTIONS).parquet(path)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The product master, one row per SKU; small and of fixed size."""
    return spark.read.schema(schemas.CATALOG).parquet(path)


def read_shards(
    spark: SparkSession, path: str, first_day: str, last_day: str, schema: StructType = schemas.SESSIONS
) -> DataFrame:
    """Visits whose export shard ``date`` ('YYYYMMDD') lies in [first_day, last_day].

    The range is a plain filter on ``date``: Parquet row-group statistics skip other shards,
    and on a folder partitioned by ``date`` it becomes partition pruning.
    """
    return read_sessions(spark, path, schema).where(F.col("date").between(first_day, last_day))


class Sources:
    """The raw tables of one data folder, read by name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def sessions(self, schema: StructType = schemas.SESSIONS) -> DataFrame:
        return read_sessions(self.spark, self.path("ga_sessions"), schema)

    def transactions(self) -> DataFrame:
        return read_transactions(self.spark, self.path("transactions"))

    def catalog(self) -> DataFrame:
        return read_catalog(self.spark, self.path("product_catalog"))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Where a file stream should watch for ``path``: its folder, and a name filter when
    ``path`` is a single file (a stream source watches folders for new files)."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        is_file = fs.exists(hpath) and fs.getFileStatus(hpath).isFile()
    except Exception:
        is_file = os.path.isfile(path)
    if is_file:
        folder, name = path.rstrip("/").rsplit("/", 1)
        return folder, name
    return path, None


def database_options(options: dict[str, str], query: str | None) -> dict[str, str]:
    """Reader options of a database source; a query that is read in parallel becomes a subquery."""
    if query is None:
        return dict(options)
    if "partitionColumn" in options:
        return {**options, "dbtable": f"({query.strip().rstrip(';')}) AS source"}
    return {**options, "query": query}


def read_source(
    spark: SparkSession,
    fmt: str,
    options: dict[str, str] | None = None,
    path: str | None = None,
    query: str | None = None,
) -> DataFrame:
    """Any Spark source given as a format plus options, optionally narrowed by a SQL query.

    For ``jdbc`` the query runs in the remote database and Spark reads its
    result, in parallel when the options name a partition column and bounds. For other
    formats the source is read from ``path`` and the query, if any, runs in Spark SQL over it
    as the view ``source``.
    """
    if fmt == "jdbc":
        return spark.read.format(fmt).options(**database_options(options or {}, query)).load()
    reader = spark.read.format(fmt).options(**(options or {}))
    df = reader.load(path) if path is not None else reader.load()
    if query is None:
        return df
    df.createOrReplaceTempView("source")
    return spark.sql(query)
