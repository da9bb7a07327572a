"""Full reload of the seven clean tables, with every check run before anything is written.

The large consolidated click table is computed once and staged as Parquet in the shared folder, so the
checks, the row count and the write reuse it instead of recomputing the consolidation, and a lost
executor does not send the job back to the raw click files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyscope.operators import quality
from studyscope.plans.tables import Tables
from studyscope.schemas import LOAD_ORDER, RAW_SCHEMAS
from studyscope.session import new_work_folder
from studyscope.sources.raw import read_raw_csv
from studyscope.sources.sinks import (
    SUBMISSION_BATCH_ROWS,
    append_jdbc,
    empty_jdbc_tables,
    open_jdbc_connection,
    publish_tables,
)

SUMMARY_SCHEMA = "table string, rows bigint, violations bigint, written boolean"


class CsvTables(Tables):
    """Tables read from headered CSV files named ``<raw table>.csv``."""

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_raw_csv(self.spark, f"{self.data_dir.rstrip('/')}/{name}.csv", name)
        return self._raw[name]


def open_tables(spark: SparkSession, raw_dir: str, source_format: str = "parquet") -> Tables:
    if source_format == "parquet":
        return Tables(spark, raw_dir)
    if source_format == "csv":
        return CsvTables(spark, raw_dir)
    raise ValueError(f"unsupported raw format: {source_format}")


def checked_clean_tables(spark: SparkSession, tables: Tables) -> tuple[dict[str, DataFrame], list[tuple]]:
    """Clean all seven tables and run the key, reference and domain checks on the whole input.

    The raw click log is scanned once: its consolidation also counts each key's domain violations, and
    the result is staged under the shared folder, so the checks, the row count and the final write share
    it and the lineage back to the raw log is cut. Integers outside the int range are counted by the
    domain check instead of failing the load. Returns the clean tables and one (table, rows, violations) tuple per
    table, in load order.
    """
    raw = {name: tables.raw(name) for name in RAW_SCHEMAS}
    clean = {table: tables.clean(table, strict=False) for table in LOAD_ORDER if table != "student_vle"}
    staged = new_work_folder(spark, "staged-student-vle")
    quality.consolidate_clicks_with_domain_counts(raw["student_vle_raw"]).write.parquet(staged)
    counted = spark.read.parquet(staged)
    clean["student_vle"] = quality.clicks_from_counted(counted)
    domains = quality.column_domain_violations(raw, skip={"student_vle"}).unionByName(
        quality.click_domain_violations(counted)
    )
    violations = (
        quality.primary_key_violations(clean, unique_by_construction={"student_vle"}).select("table", "n")
        .unionByName(quality.foreign_key_orphans(clean).select(F.col("child").alias("table"), "n"))
        .unionByName(domains.select("table", F.col("n_bad").alias("n")))
        .groupBy("table")
        .agg(F.sum("n").alias("n"))
        .select("table", F.lit("violations").alias("measure"), "n")
    )
    counts = reduce(
        lambda a, b: a.unionByName(b),
        [clean[t].agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("table"), F.lit("rows").alias("measure"), "n")
         for t in LOAD_ORDER],
    )
    # One action runs every check and every row count.
    measured = {(r["table"], r["measure"]): int(r["n"]) for r in counts.unionByName(violations).collect()}
    summary = [(t, measured[(t, "rows")], measured.get((t, "violations"), 0)) for t in LOAD_ORDER]
    return clean, summary


def run_etl(spark: SparkSession, raw_dir: str, target_dir: str, source_format: str = "parquet") -> DataFrame:
    """Clean, check and, only when every check passes, replace all seven tables under ``target_dir``.

    One row per clean table: rows, violations, and whether it was written. Tables are replaced whole,
    parents first, and published with a single entry (read them with ``sources.sinks.read_published``): readers
    see all the old tables until all the new ones are there, a rerun leaves identical tables, and nothing earlier
    is deleted.
    """
    clean, summary = checked_clean_tables(spark, open_tables(spark, raw_dir, source_format))
    ok = all(v == 0 for _, _, v in summary)
    if ok:
        publish_tables({table: clean[table] for table in LOAD_ORDER}, target_dir)
    return spark.createDataFrame([(t, r, v, ok) for t, r, v in summary], SUMMARY_SCHEMA)


def export_tables_to_database(
    spark: SparkSession,
    raw_dir: str,
    url: str | None,
    properties: dict[str, str] | None = None,
    source_format: str = "parquet",
) -> DataFrame:
    """Load the seven checked tables into a relational database that already declares them.

    Nothing is written when a check fails. Otherwise the tables are emptied children first, then filled
    parents first; submissions go in batches of 50,000 rows. One row per table with rows written.
    """
    clean, summary = checked_clean_tables(spark, open_tables(spark, raw_dir, source_format))
    ok = all(v == 0 for _, _, v in summary)
    if ok:
        if not url:
            raise ValueError("a JDBC url is required to export checked tables")
        props = dict(properties or {})
        empty_jdbc_tables(open_jdbc_connection(spark, url, props), list(reversed(LOAD_ORDER)))
        for table in LOAD_ORDER:
            batch = SUBMISSION_BATCH_ROWS if table == "student_assessment" else 10_000
            append_jdbc(clean[table], url, table, props, batch)
    return spark.createDataFrame(
        [(t, r if ok else 0) for t, r, _ in summary], "table string, rows_written bigint"
    )

