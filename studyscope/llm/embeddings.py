"""Near-duplicate embeddings: exact links by cosine within the cells of a spherical k-means model.

Equal vectors, found by a 128-bit hash, count as one throughout. K-means with cosine distances, fitted on a bounded sample, gives each vector
the cell of its nearest centre. Two vectors that link are at most ``reach`` apart, so if they lie in different cells,
one of them is within half of that of the plane between the two centres: such vectors are guests in the other cell,
and no link is lost. Within a cell, vectors are compared in blocks by matrix products in double precision.

Vectors so close to their centre that all of them must link with one another (the core of a cell) aren't compared
among themselves but counted, so a large group of near copies costs no more than its size. Tasks report sums of
links and trees that span what is linked, never the pairs.

Results for odd input: a vector that is null, empty, zero, or has null or non-finite components links with nothing, nor
does one without a label; vectors of different lengths don't link; equal rows link with each other; rows that repeat
an id count as vectors of their own. Other columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyscope.llm.graph import connected_components
from studyscope.llm.skew import join_per_key
from studyscope.operators.joins import join_small
from studyscope.sources.sinks import stored

#: Cells of the model at most, and vectors per cell that it is fitted on.
MAX_CELLS = 10_000
SAMPLE_PER_CELL = 40
ITERATIONS = 8

#: Vectors in a block; a task compares two blocks.
BLOCK_ROWS = 1_500

#: Numbers that a task holds at a time while it looks for cells.
CHUNK = 4_000_000

MARGIN = 1e-9


def usable(vector: Column) -> Column:
    """Whether a vector has a direction."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_vectors(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors of one length as rows of length 1."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(float)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small numbers have no place
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def fit_centres(vectors: DataFrame, n_vectors: int, n_cells: int, min_cosine: float) -> np.ndarray:
    """Centres of at most ``n_cells`` cells, learned from about ``SAMPLE_PER_CELL`` vectors for each.

    Centres that would link with an earlier one are left out, so that a group of near copies keeps to one cell.
    """
    share = min(1.0, SAMPLE_PER_CELL * n_cells / n_vectors)
    chosen = F.pmod(F.xxhash64("vector"), F.lit(2**30)) <= share * 2**30
    sample = stored(vectors.where(chosen).select(array_to_vector("vector").alias("features")), "sample")
    model = KMeans(k=n_cells, distanceMeasure="cosine", maxIter=ITERATIONS, seed=1).fit(sample)
    centres = np.array(model.clusterCenters())
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    kept = []
    for i, centre in enumerate(centres):
        if not kept or (centres[kept] @ centre).max() < min_cosine:
            kept.append(i)
    return centres[kept]


def place(groups: DataFrame, centres: np.ndarray, size: int, min_cosine: float) -> DataFrame:
    """Add each vector's own cell as ``home``; vectors that aren't of the model's ``size`` share one.

    ``core`` says whether it must link with all others in the core of its own cell, ``guest_in`` lists the other cells.
    """
    shared = groups.sparkSession.sparkContext.broadcast(centres)  # MAX_CELLS bounds its size
    half_reach = math.sqrt(2 - 2 * min_cosine) / 2 * (1 + MARGIN)
    within_core = math.cos(math.acos(min_cosine) / 2) + MARGIN
    same = groups.where(F.size("vector") == size)
    added = [F.lit(0).alias("home"), F.lit(False).alias("core"), F.array().cast("array<int>").alias("guest_in")]

    def placed(batches):
        centres = shared.value
        step = max(1, CHUNK // len(centres))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                some = batch.slice(start, step)
                units = unit_vectors(some.column(some.schema.get_field_index("vector")), size)
                cosines = units @ centres.T
                home = cosines.argmax(axis=1)
                nearest = cosines[np.arange(len(home)), home]
                apart = np.sqrt(np.maximum(2 - 2 * centres[home] @ centres.T, 0))
                guest = nearest[:, None] - cosines <= half_reach * apart + MARGIN
                guest[np.arange(len(home)), home] = False
                row, cell = np.nonzero(guest)
                limits = pa.array(np.searchsorted(row, np.arange(len(home) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    *some.columns, pa.array(home, pa.int32()), pa.array(nearest >= within_core),
                    pa.ListArray.from_arrays(limits, pa.array(cell, pa.int32())),
                ], names=[*some.schema.names, "home", "core", "guest_in"])

    return same.mapInArrow(placed, same.select("*", *added).schema).union(groups.where(F.size("vector") != size).select("*", *added))


def counted_links(linked: np.ndarray, cell: int, home: np.ndarray, guest_in: list, block: np.ndarray, within: bool) -> np.ndarray:
    """Which pairs of linked vectors are a task's to count: those ``within`` one block, or between two."""
    own = home == cell
    linked &= own[:, None] | own
    if within:
        np.fill_diagonal(linked, False)
    else:
        linked &= block[:, None] != block
    # A pair may meet in the home cells of both; then the cell with the smaller number counts it.
    before = np.unique(home[home < cell])
    if len(before):
        elsewhere = np.zeros((len(home), len(before)), dtype=bool)
        for i in np.flatnonzero(own):
            elsewhere[i] = np.isin(before, guest_in[i])
        guests = np.flatnonzero(home < cell)
        twice = elsewhere[:, np.searchsorted(before, home[guests])]
        linked[:, guests] &= ~twice
        linked[guests] &= ~twice.T
    return linked


def spanning_tree(linked: np.ndarray) -> tuple[list[int], list[int]]:
    """Pairs that connect everything that ``linked`` does."""
    a, b, left = [], [], linked.any(axis=1)
    for start in np.flatnonzero(left).tolist():
        ahead = [start] if left[start] else []
        left[start] = False
        while ahead:
            i = ahead.pop()
            found = np.flatnonzero(linked[i] & left).tolist()
            left[found] = False
            ahead += found
            a += [i] * len(found)
            b += found
    return a, b


def compare(members: DataFrame, min_cosine: float) -> DataFrame:
    """Links within every cell: rows with a ``node`` and how many others it links with, and rows ``a``, ``b`` that connect."""
    key = ["label", "size", "cell"]
    blocks = members.groupBy(*key).agg(
        F.ceil(F.count_if("in_core") / BLOCK_ROWS).alias("core_blocks"), F.ceil(F.count_if(~F.col("in_core")) / BLOCK_ROWS).alias("blocks"),
        F.count("*").alias("n"),
    ).where("n > 1 and blocks > 0").drop("n")
    mine = F.when(F.col("in_core"), F.col("blocks") + F.pmod(F.xxhash64("node"), "core_blocks")).otherwise(
        F.pmod(F.xxhash64("node"), F.col("blocks")))
    n_others = F.col("blocks") + F.when(F.col("in_core"), 0).otherwise(F.col("core_blocks"))
    dealt = join_small(members, stored(blocks, "blocks"), key).withColumn("block", mine).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("bigint"), n_others - 1)))

    def linked(key, table):
        size, cell, first, second = (part.as_py() for part in key[1:])
        units = unit_vectors(table["vector"].combine_chunks(), size)
        node, leader, copies, home, block = (table[c].to_numpy() for c in ("node", "leader", "copies", "home", "block"))
        found = counted_links(units @ units.T >= min_cosine, cell, home, table["guest_in"].to_pylist(), block, first == second)
        n_links = found @ copies.astype(float)
        a, b = spanning_tree(found)
        some = np.flatnonzero(n_links)
        none, n = pa.nulls(len(some), pa.int64()), pa.nulls(len(a), pa.int64())
        return pa.table({
            "node": pa.chunked_array([pa.array(node[some]), n]), "n_links": pa.chunked_array([pa.array(n_links[some].astype(np.int64)), n]),
            "a": pa.chunked_array([none, pa.array(leader[a])]), "b": pa.chunked_array([none, pa.array(leader[b])]),
        })

    pair = [F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")]
    return dealt.groupBy(*key, *pair).applyInArrow(linked, "node bigint, n_links bigint, a bigint, b bigint")


def near_duplicates(vectors: DataFrame, min_cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label") -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of each row.

    Rows of one label link when their cosine is ``min_cosine`` or more. ``component_id`` is the smallest id that links
    lead to, its own included, and the row that has it is the one to keep of its group.
    """
    vector = F.col(vector_col)
    if vectors.schema[vector_col].dataType.simpleString() != "array<float>":
        vector = vector.cast("array<double>")
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), vector.alias("vector"))
    is_usable = usable(F.col("vector")) & F.col("label").isNotNull()
    alone = rows.where(~is_usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    key = {"hash": F.xxhash64("label", "vector"), "hash_2": F.xxhash64("vector", "label")}
    rows = rows.where(is_usable).withColumns(key)
    groups = rows.groupBy(*key).agg(F.first("label").alias("label"), F.first("vector").alias("vector"),
                                    F.min("vec_id").alias("smallest"), F.count("*").alias("copies"))
    groups = stored(groups.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")

    # The length that the largest label's vectors have is dealt to cells.
    sizes = groups.groupBy(F.size("vector").alias("size"), "label").agg(F.count("*").alias("n")).groupBy("size").agg(
        F.max("n").alias("largest"), F.sum("n").alias("n"))
    most = sizes.orderBy(F.desc("largest"), "size").first()
    if most is None:
        return alone.withColumn("kept", F.lit(True))
    n_cells = min(MAX_CELLS, math.ceil(math.sqrt(most["largest"])))
    centres = np.ones((1, most["size"]))  # a single cell needs no model
    if n_cells > 1:
        centres = fit_centres(groups.where(F.size("vector") == most["size"]), most["n"], n_cells, min_cosine)
    placed = place(groups, centres / np.linalg.norm(centres, axis=1, keepdims=True), most["size"], min_cosine)
    core_of = -1 - F.pmod(F.xxhash64("label", F.size("vector"), "home"), F.lit(2**62))
    placed = stored(placed.withColumn("leader", F.when(F.col("core"), core_of).otherwise(F.col("node"))), "placed")

    members = placed.withColumn("size", F.size("vector")).withColumn("cell", F.explode(F.concat(F.array("home"), "guest_in")))
    members = members.withColumn("in_core", F.col("core") & (F.col("cell") == F.col("home")))
    found = stored(compare(members, min_cosine), "links")

    links = found.where("node is not null").groupBy("node").agg(F.sum("n_links").alias("n_links"))
    cores = placed.where("core").groupBy("leader").agg(F.sum("copies").alias("in_core"), F.count("*").alias("n_rows"))
    components = connected_components(found.where("a is not null"), "a", "b").withColumnRenamed("node", "leader")
    described = join_per_key(placed.select("node", "leader", "smallest", "copies"), stored(cores, "cores"), ["leader"], "n_rows")
    described = stored(described.join(links, "node", "left").join(components, "leader", "left").select(
        "node", "smallest", F.coalesce("component", "leader").alias("component"),
        (F.coalesce("n_links", F.lit(0)) + F.coalesce("in_core", "copies") - 1).alias("n_links"),
    ), "described")
    smallest = described.groupBy("component").agg(F.min("smallest").alias("component_id"), F.count("*").alias("n_rows"))
    known = join_per_key(described, stored(smallest, "components"), ["component"], "n_rows").select("node", "n_links", "component_id")
    groups = stored(groups.select("node", *key, "copies").join(known, "node").drop("node"), "groups")
    linked = join_per_key(rows.select("vec_id", *key), groups, [*key], "copies").select(*alone.columns)
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, within each label."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
