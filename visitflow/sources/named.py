"""Tables known by name: in the session's catalog, or in a database given by connection options.

A stored statement reads them, and results are appended to them as text. In the catalog a statement
takes table names as parameters, written ``IDENTIFIER(:name)``; a database gets its statement as it
stands in the file.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.sources.sinks import as_text, lower_names, text_schema
from visitflow.sources.sqlfile import read_sql_file
from visitflow.sources.tables import read_source


@dataclass(frozen=True)
class StoredQuery:
    """A statement in a file, and where it runs."""

    path: str
    tables: dict[str, str] = field(default_factory=dict)
    """Catalog names for the statement's parameters."""
    database: dict[str, str] | None = None
    """Spark's JDBC options (url, driver, user, partitionColumn, ...); None for the catalog."""

    def read(self, spark: SparkSession) -> tuple[DataFrame, str]:
        """The statement's rows and its text. A missing table or statement is an error."""
        statement = read_sql_file(spark, self.path)
        if self.database is not None:
            return read_source(spark, "jdbc", self.database, query=statement), statement
        return spark.sql(statement, args=self.tables), statement


@dataclass(frozen=True)
class NamedTable:
    """A table to append to, by name."""

    name: str
    database: dict[str, str] | None = None
    """Spark's JDBC options; None for the catalog."""

    def writer_options(self) -> dict[str, str]:
        return {**(self.database or {}), "dbtable": self.name}

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as text by column name, creating the table with text columns if absent.

        Names are lower-cased. Columns of the table that ``df`` lacks get null; a column that the
        table lacks is an error. Rows already there stay. A failed write raises.
        """
        text = as_text(lower_names(df))
        if self.database is not None:
            text.write.format("jdbc").options(**self.writer_options()).mode("append").save()
            return
        spark = df.sparkSession
        if not spark.catalog.tableExists(self.name):
            empty = spark.createDataFrame([], text_schema(text.columns))
            empty.write.format("parquet").mode("ignore").saveAsTable(self.name)
        columns = spark.table(self.name).columns
        extra = set(text.columns) - {c.lower() for c in columns}
        if extra:
            raise ValueError(f"table {self.name} has no columns {sorted(extra)}")
        row = [F.col(c.lower()) if c.lower() in text.columns else F.lit(None).cast("string") for c in columns]
        text.select(*[value.alias(c) for value, c in zip(row, columns)]).write.insertInto(self.name)
