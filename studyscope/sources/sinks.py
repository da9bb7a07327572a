"""Writers for clean tables, summary files and relational databases.

Tables are replaced by publication, never by deletion: each write goes to a fresh version folder,
``<table>/versions/version=<id>``, and only then is one row appended to ``<table>/published``. Readers take
the latest published version, so a replaced table is replaced whole, a reader never sees a half-written
version, and no earlier file is removed. Reports are written the same way into fresh folders.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyscope.session import new_work_folder

SUBMISSION_BATCH_ROWS = 50_000


def new_version_id() -> str:
    """A unique, time-ordered version name."""
    return f"v{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


def append_log_entry(spark: SparkSession, log: str, number: int, attempt: str) -> None:
    """Append one (number, attempt, time) row to a publication log; written after the data it names."""
    spark.range(1).select(
        F.lit(number).cast("bigint").alias("number"),
        F.lit(attempt).alias("attempt"),
        F.current_timestamp().alias("published_at"),
    ).write.mode("append").parquet(log)


def latest_log_entries(spark: SparkSession, log: str) -> DataFrame | None:
    """The latest published attempt per number (one small row each), or None before the first entry."""
    try:
        entries = spark.read.parquet(log)
    except AnalysisException:
        return None
    return entries.groupBy("number").agg(F.max_by("attempt", "published_at").alias("attempt"))


def publish_table(df: DataFrame, table_dir: str, max_rows_per_file: int = 0) -> str:
    """Write ``df`` as a new version of the table at ``table_dir`` and publish it; returns its folder."""
    table_dir = table_dir.rstrip("/")
    version = new_version_id()
    path = f"{table_dir}/versions/version={version}"
    writer = df.write
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    writer.parquet(path)
    append_log_entry(df.sparkSession, f"{table_dir}/published", 0, version)
    return path


def publish_tables(tables: dict[str, DataFrame], folder: str) -> str:
    """Write several tables as one new version of ``folder`` and publish them together; returns the version's folder.

    Readers of any of the tables (:func:`read_published`) see the earlier version until all of them are written.
    """
    folder, version = folder.rstrip("/"), new_version_id()
    path = f"{folder}/versions/version={version}"
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}")
    append_log_entry(SparkSession.active(), f"{folder}/published", 0, version)
    return path


def read_published(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One of the tables that were published together in ``folder``."""
    return spark.read.parquet(f"{published_path(spark, folder)}/{table}")


def is_published(spark: SparkSession, table_dir: str) -> bool:
    """Whether a version of the table has been published."""
    return latest_log_entries(spark, f"{table_dir.rstrip('/')}/published") is not None


def published_path(spark: SparkSession, table_dir: str) -> str:
    """Folder of the latest published version of a table (a plain Parquet dataset)."""
    table_dir = table_dir.rstrip("/")
    latest = latest_log_entries(spark, f"{table_dir}/published")
    row = latest.first() if latest is not None else None
    if row is None:
        raise FileNotFoundError(f"no published version of the table at {table_dir}")
    return f"{table_dir}/versions/version={row['attempt']}"


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest published version of a table."""
    return spark.read.parquet(published_path(spark, table_dir))


def stored(df: DataFrame, label: str, max_rows_per_file: int = 0) -> DataFrame:
    """``df`` written once to a fresh shared folder and read back.

    Whatever is built on the result reads that copy: nothing is computed twice, a lost executor doesn't send work
    back to the sources, and unlike a cached DataFrame the copy is never mistaken for later input.
    """
    folder = new_work_folder(df.sparkSession, label)
    df.write.option("maxRecordsPerFile", max_rows_per_file).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def append_table(df: DataFrame, path: str, max_rows_per_file: int = 0) -> None:
    """Add rows to the Parquet dataset at ``path``; ``max_rows_per_file`` bounds each written file."""
    writer = df.write.mode("append")
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    writer.parquet(path)


def write_single_csv(df: DataFrame, folder: str) -> str:
    """Save a small result as one CSV file with a header, values unrounded, in a fresh folder; returns it."""
    path = f"{folder.rstrip('/')}/{new_version_id()}"
    df.coalesce(1).write.option("header", True).csv(path)
    return path


def open_jdbc_connection(spark: SparkSession, url: str, properties: dict[str, str]):
    """A ``java.sql.Connection`` of Spark's own process, without automatic commits."""
    jvm = spark.sparkContext._jvm
    if "driver" in properties:
        jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(properties["driver"])
    settings = jvm.java.util.Properties()
    for name, value in properties.items():
        settings.setProperty(name, value)
    connection = jvm.java.sql.DriverManager.getConnection(url, settings)
    connection.setAutoCommit(False)
    return connection


def empty_jdbc_tables(connection, tables: list[str]) -> None:
    """Delete all rows of the tables, in the given order and in one transaction.

    Deleting, unlike truncating or replacing a table, keeps its declared keys and works while other tables refer
    to it, as long as those come first.
    """
    try:
        statement = connection.createStatement()
        for table in tables:
            statement.executeUpdate(f"DELETE FROM {table}")
        connection.commit()
    finally:
        connection.close()


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_rows: int = 1000) -> None:
    """Insert rows into an existing database table in batches of ``batch_rows``."""
    df.write.mode("append").option("batchsize", str(batch_rows)).jdbc(url, table, properties=properties)
