"""Stored SQL statements: read a statement from a file and run it with Spark SQL."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from visitflow.operators import audit as audit_ops


def read_sql_file(spark: SparkSession, path: str) -> str:
    """The text of a stored statement; a missing or empty file is an error.

    A local file is read directly; any other path is read through Spark, so it may be on
    any file system the cluster can reach (one small file, one row on the driver). A
    trailing ';' is dropped, since Spark runs one statement per call.
    """
    if os.path.isfile(path):
        with open(path, encoding="utf-8") as f:
            text = f.read().strip()
    else:
        try:
            text = "\n".join(r[0] for r in spark.read.option("wholetext", "true").text(path).collect()).strip()
        except Exception as exc:
            raise FileNotFoundError(f"cannot read SQL file {path}") from exc
    if text.endswith(";"):
        text = text[:-1].rstrip()
    if not text:
        raise ValueError(f"SQL file {path} is empty")
    return text


def run_sql_file(spark: SparkSession, path: str, source: str = "sql file") -> tuple[DataFrame, dict]:
    """Run the stored statement against the session's views; return its rows and an import-log row."""
    statement = read_sql_file(spark, path)
    return audit_ops.audited_read(source, statement, lambda: spark.sql(statement))
