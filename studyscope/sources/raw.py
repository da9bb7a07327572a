"""Readers of the seven raw input tables.

Columns are matched by name and cast to the declared raw type, so a file with reordered columns still
loads correctly and a missing column fails loudly. Parquet keeps its column pruning and filter pushdown:
the casts are no-ops when the file already has the declared types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from studyscope.schemas import RAW_SCHEMAS

# Text that a CSV reader treats as a missing value (the common spreadsheet and pandas tokens).
CSV_NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name and cast each to its declared type."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks declared columns {missing}; it has {df.columns}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def raw_path(data_dir: str, name: str, extension: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{extension}"


def files_state(spark: SparkSession, paths: list[str]) -> str:
    """A name for the files under ``paths`` as they are now; it changes when a file is added, removed or written anew."""
    files = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")  # contents stay unread
    state = files.agg(F.count("*"), F.sum("length"), F.bit_xor(F.xxhash64("*"))).first()
    return "-".join(str(part) for part in state)


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet table from ``data_dir`` with its declared schema."""
    return conform(spark.read.parquet(raw_path(data_dir, name)), RAW_SCHEMAS[name])


def read_raw_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one raw CSV file with a header; missing-value tokens become null, columns matched by name.

    Fields with doubled quotes inside quotes are read as one value (``"x ""q"", y"`` is ``x "q", y``).
    """
    text = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .csv(path)
    )
    text = text.select(
        [F.when(~F.col(c).isin(CSV_NULL_TOKENS), F.col(c)).alias(c) for c in text.columns]
    )
    return conform(text, RAW_SCHEMAS[name])


def read_raw_stream(
    spark: SparkSession,
    landing_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
    source_format: str = "parquet",
) -> DataFrame:
    """Read delivered files of a raw table as a stream with its declared schema.

    CSV deliveries need a header that names the declared columns in order (a mismatch fails the stream
    instead of silently shifting columns), and their missing-value tokens become null.
    """
    schema = RAW_SCHEMAS[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source_format == "parquet":
        return reader.parquet(landing_dir)
    if source_format != "csv":
        raise ValueError(f"unsupported delivery format: {source_format}")
    rows = (
        reader.option("header", True).option("enforceSchema", False).option("escape", '"')
        .option("nullValue", "\u0000").option("emptyValue", "").csv(landing_dir)
    )
    return rows.select(
        [
            (F.when(~F.col(f.name).isin(CSV_NULL_TOKENS), F.col(f.name)) if f.dataType == T.StringType() else F.col(f.name)).alias(f.name)
            for f in schema.fields
        ]
    )
