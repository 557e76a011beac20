"""Named Parquet tables under one shared folder.

Jobs that rebuild or append tables write them here. The folder must be visible to every
executor, so by default it lives under the cluster's ``spark.checkpoint.dir``; a machine-local
temporary folder would lose data when an executor goes away.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or ``setCheckpointDir``)."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor can reach"
        )
    return root.rstrip("/")


class Workspace:
    """A folder of Parquet tables addressed by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fresh = False  # whether the folder was named for this run

    @classmethod
    def for_run(cls, spark: SparkSession, job: str) -> "Workspace":
        """A fresh folder for one run of a job, under the shared root."""
        work = cls(spark, f"{shared_root(spark)}/visitflow/{job}-{uuid.uuid4().hex[:12]}")
        work.fresh = True
        return work

    def delete(self) -> None:
        """Delete the folder of a run that no longer needs its tables; only ``for_run`` makes such folders.

        They stay where the session has no file system to ask (Spark Connect).
        """
        if not self.fresh:
            raise ValueError(f"{self.root} was not made by this run")
        jvm = getattr(self.spark, "_jvm", None)
        if jvm is not None:
            folder = jvm.org.apache.hadoop.fs.Path(self.root)
            folder.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """A table by name. One divided into folders holds no file while it is empty, so give its ``schema``."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Rebuild a table from ``df``; a rerun with the same input leaves the same rows.

        Overwrite is not atomic: readers during the write may see a partial table.
        """
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        if not partition_by:
            return self.read(name)
        fields = sorted(df.schema.fields, key=lambda f: f.name in partition_by)
        return self.read(name, StructType(fields))

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(name))

    def replace_all(self, tables: dict[str, DataFrame], parallel: int = 4) -> dict[str, DataFrame]:
        """Rebuild several independent tables, submitting their jobs concurrently.

        Each write is its own Spark job; running them side by side lets the scheduler fill
        executors that one job alone would leave idle (small inputs, few files).
        """
        with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
            futures = {name: pool.submit(self.replace, name, df) for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}


def run_concurrently(*jobs):
    """Run independent driver-side calls (each submitting Spark jobs) side by side; return results."""
    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        futures = [pool.submit(job) for job in jobs]
        return [f.result() for f in futures]
