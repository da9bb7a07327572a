"""Connected components of an edge table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyscope.session import new_work_folder


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) for every node of the undirected edges ``a``-``b``.

    Each round links every node's larger neighbours, then its smaller ones, to the smallest node it knows, so
    components shrink to stars in a few rounds whatever their shape. Rounds are written to the shared folder.
    Null ends and loops are ignored; repeated edges count once.
    """
    spark, folder = edges.sparkSession, new_work_folder(edges.sparkSession, "components")
    links = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    seen, turn = None, 0
    while True:
        links.write.parquet(f"{folder}/{turn}")
        links = spark.read.schema(links.schema).parquet(f"{folder}/{turn}")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct()
            )
        seen, turn = state, turn + 1
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = small.union(least.select("u", "m")).distinct()
