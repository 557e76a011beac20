"""Import and join audit logs.

Each source read and each audited join leaves one row in a fixed-schema log table, so runs can
be compared over time. Log rows are tiny metadata records built on the driver; the counts in
them come from Spark jobs over the data.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from visitflow import schemas
from visitflow.operators.joins import JoinAudit
from visitflow.sources.workspace import Workspace

IMPORT_LOGS = "import_logs"
JOIN_LOGS = "join_logs"


def _now() -> datetime:
    return datetime.now(timezone.utc)


def input_megabytes(spark: SparkSession, path: str) -> float | None:
    """Bytes of the files under a path divided by 1,000,000, from one summary of the folder.

    None where the session has no file system to ask (Spark Connect).
    """
    jvm = getattr(spark, "_jvm", None)
    if jvm is None:
        return None
    folder = jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return files.getContentSummary(folder).getLength() / 1_000_000


def audited_read(
    source: str, query: str, load: Callable[[], DataFrame], path: str | None = None
) -> tuple[DataFrame, dict]:
    """Run a read and describe it: rows, top-level columns, input size, seconds, finish time.

    The row count is a Spark job over the source (for Parquet it reads no column data).
    The input size is known only for a ``path``.
    """
    start = time.perf_counter()
    df = load()
    rows = df.count()
    elapsed = max(time.perf_counter() - start, 0.0)
    record = {
        "source": source,
        "query": query,
        "row_count": int(rows),
        "col_count": len(df.columns),
        "data_mb": input_megabytes(df.sparkSession, path) if path else None,
        "time_sec": float(elapsed),
        "timestamp": _now(),
    }
    return df, record


def import_log_frame(spark: SparkSession, records: list[dict]) -> DataFrame:
    names = [f.name for f in schemas.IMPORT_LOG.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in records], schemas.IMPORT_LOG)


def join_log_frame(spark: SparkSession, audits: list[tuple[JoinAudit, datetime]]) -> DataFrame:
    rows = []
    for a, ts in audits:
        rows.append(
            (
                a.df1_shape,
                a.df2_shape,
                list(a.join_columns),
                list(a.output_columns),
                a.result_shape,
                int(a.duplicated_rows),
                ts,
            )
        )
    return spark.createDataFrame(rows, schemas.JOIN_LOG)


def append_import_logs(ws: Workspace, records: list[dict]) -> None:
    ws.append(IMPORT_LOGS, import_log_frame(ws.spark, records))


def append_join_log(ws: Workspace, audit: JoinAudit, ts: datetime | None = None) -> None:
    ws.append(JOIN_LOGS, join_log_frame(ws.spark, [(audit, ts or _now())]))
