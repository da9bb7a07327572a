"""Full reload that survives dirty files: rows that break a rule go to quarantine, the others are published.

Every clean table passes the same tests in the same order, parents before children, and each test sees only the
rows that passed the earlier ones. The published tables therefore satisfy every declared key, reference and
column type. Tables and quarantine appear together, as one new version of the target folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyscope.operators import cleaning, quality
from studyscope.operators.joins import dealt_by_key, join_small
from studyscope.plans.etl import open_tables
from studyscope.schemas import CLICK_KEY, FOREIGN_KEYS, LOAD_ORDER, PRIMARY_KEYS
from studyscope.sources.sinks import publish_tables, stored

REASONS = ["bad_value", "null_key", "repeat", "conflict", "orphan"]
QUARANTINE = "quarantine"


def _rejected(rows: DataFrame, table: str, reason: str, copies: F.Column | None = None) -> DataFrame:
    """Rows as quarantine keeps them: as JSON text, with their table, reason and number of copies."""
    columns = [c for c in rows.columns if c != "copies"]
    n = F.lit(1).cast("bigint") if copies is None else copies
    text = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return rows.select(F.lit(table).alias("table"), F.lit(reason).alias("reason"), n.alias("copies"), text.alias("row"))


def _any_null(columns: list[str]) -> F.Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def sort_out(raw: DataFrame, table: str, parents: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The clean rows of one table that pass every test, and the rejected ones.

    Equal rows are counted before anything is joined, so repeats cost nothing later. Clicks are summed by key, so
    they have no repeats or conflicts.
    """
    # Kept, as each test below would otherwise read the raw rows and parse their numbers again.
    flagged = stored(quality.with_misfits(raw, table), f"checked-{table}")
    rejected = [_rejected(flagged.where("misfit").drop("misfit"), table, "bad_value")]
    good = flagged.where(~F.col("misfit")).drop("misfit")
    if table == "student_vle":
        rejected.append(_rejected(cleaning.dropped_click_rows(good), table, "null_key"))
        rows = cleaning.clean_click_rows(good, strict=False)
    else:
        rows = cleaning.CLEANERS[table](good, strict=False)
        no_key = _any_null(PRIMARY_KEYS[table])
        rejected.append(_rejected(rows.where(no_key), table, "null_key"))
        counted = stored(rows.where(~no_key).groupBy(*rows.columns).agg(F.count("*").alias("copies")), f"distinct-{table}")
        rejected.append(_rejected(counted.where("copies > 1"), table, "repeat", F.col("copies") - 1))
        rows, key = counted.drop("copies"), PRIMARY_KEYS[table]
        shared = stored(rows.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1").drop("n"), f"conflicts-{table}")
        rejected.append(_rejected(join_small(rows, shared, key, "left_semi"), table, "conflict"))
        rows = join_small(rows, shared, key, "left_anti")
    for child, columns, parent, parent_columns in FOREIGN_KEYS:
        if child == table:
            keys = parents[parent].select(*[F.col(p).alias(c) for p, c in zip(parent_columns, columns)])
            exempt = _any_null(columns)
            orphans = join_small(rows.where(~exempt), keys, columns, "left_anti")
            rejected.append(_rejected(orphans, table, "orphan"))
            rows = join_small(rows.where(~exempt), keys, columns, "left_semi").unionByName(rows.where(exempt))
    if table == "student_vle":
        rows = cleaning.consolidate_clicks(dealt_by_key(rows, CLICK_KEY, flagged.count()))
    return rows, reduce(DataFrame.unionByName, rejected)


def reload_with_quarantine(spark: SparkSession, raw_dir: str, target_dir: str, source_format: str = "parquet") -> DataFrame:
    """Publish all seven tables and the quarantine; one row per table with its counts.

    Read the tables back with ``sources.sinks.read_published``; ``quarantine`` is one of them.
    """
    tables, loaded, rejected = open_tables(spark, raw_dir, source_format), {}, []
    for table in LOAD_ORDER:
        rows, gone = sort_out(tables.raw(f"{table}_raw"), table, loaded)
        loaded[table] = stored(rows, f"loaded-{table}")
        rejected.append(gone)
    quarantine = stored(reduce(DataFrame.unionByName, rejected), QUARANTINE)
    publish_tables(loaded | {QUARANTINE: quarantine}, target_dir)

    measures = [quarantine.groupBy("table", "reason").agg(F.sum("copies").alias("n"))]
    for table in LOAD_ORDER:
        for measure, rows in (("input", tables.raw(f"{table}_raw")), ("loaded", loaded[table])):
            measures.append(rows.agg(F.count("*").alias("n")).select(F.lit(table).alias("table"), F.lit(measure).alias("reason"), "n"))
    wide = reduce(DataFrame.unionByName, measures).groupBy("table").pivot("reason", ["input", *REASONS, "loaded"]).agg(F.sum("n"))
    return wide.select("table", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(f"n_{c}") for c in ("input", *REASONS, "loaded")])
