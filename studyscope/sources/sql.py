"""Query sources: a SQL query over named tables, or over a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_sql_query(spark: SparkSession, sql: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Run ``sql`` over the given DataFrames, each visible under its name for this query only."""
    return spark.sql(sql, **tables) if tables else spark.sql(sql)


def read_jdbc_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None,
                    fetch_rows: int = 10_000) -> DataFrame:
    """Read the result of ``query`` from a relational database through Spark's JDBC source."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query).option("fetchsize", fetch_rows)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
