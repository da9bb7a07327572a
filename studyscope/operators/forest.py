"""A random forest that is grown by many tasks and kept as a table, so that no process ever holds all its trees.

The first splits of a tree are made on row counts in quantile bins. They cut the rows into parts of bounded size, and a
task grows the rest of the tree below each part, on the exact values. The table has one row for the top of each tree
(``part`` -1) and one for every part below it. Tops and parts are grown by the same function, and each draws its own
bootstrap sample of the rows that it sees.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyscope.sources.sinks import publish_table, stored

# Nodes at the top of a tree are split until they have at most so many rows.
PART_ROWS = 50_000
# A task places so many points in all trees.
PLACED_POINTS = 20_000
# A row holds tens of thousands of nodes, and readers unpack up to 4,096 rows of a file at once.
ROWS_PER_FILE = 16
# A task applies about so many parts of trees.
PARTS_PER_TASK = 8
TOP_BINS = 64
TRIED_FEATURES = 2
TOP = -1
FOREST_SCHEMA = ("tree int, part int, feature array<int>, cut array<double>, child array<int>, chance array<double>, "
                 "decrease array<double>")


def grow(x: np.ndarray, n: np.ndarray, good: np.ndarray, seed: list[int], max_depth: int, part_rows: int = 0) -> dict:
    """The nodes of a tree over distinct points ``x``; each stands for ``n`` rows, ``good`` of them with label 1.

    Rows with ``x[feature] <= cut`` go to node ``child``, the others to the node after it; a leaf has feature -1. A node
    isn't split if it has one label, equal points or at most ``part_rows`` rows. ``decrease`` sums up the impurity
    decrease by feature.
    """
    order, rng = np.lexsort(x.T), np.random.default_rng(seed)
    x, n, good = x[order], n[order], good[order]
    drawn = np.stack([rng.poisson(n - good), rng.poisson(good)]).astype(float)  # a bootstrap sample, by label
    if not drawn.any():
        drawn = np.stack([n - good, good]).astype(float)
    x, w = x[drawn.any(0)], drawn[:, drawn.any(0)]
    node, nodes, known, decrease = np.zeros(len(x), int), [], 1, np.zeros(x.shape[1])
    for depth in range(max_depth + 1):  # all nodes of a depth at once, their points side by side
        first = np.flatnonzero(np.diff(node, prepend=-1))
        total, every = np.add.reduceat(w, first, axis=1), np.arange(len(first))
        varies = np.maximum.reduceat(x, first) > np.minimum.reduceat(x, first)
        can = varies.any(1) & (total > 0).all(0) & (total.sum(0) > part_rows) & (depth < max_depth)
        tried = np.argsort(np.where(varies, rng.random(varies.shape), 2), axis=1)[:, :TRIED_FEATURES]
        purity = (total**2).sum(0) / total.sum(0)
        best, feature, cut = np.full(len(first), -1.0), np.full(len(first), -1), np.zeros(len(first))
        for f in tried.T if can.any() else ():
            value = x[np.arange(len(x)), f[node]]
            by = np.lexsort((value, node))
            value, here = value[by], w[:, by]
            sums = here.cumsum(1)
            left = sums - (sums - here)[:, first][:, node]
            right = total[:, node] - left
            ends = np.append((value[1:] > value[:-1]) & (node[1:] == node[:-1]), False) & can[node]
            score = np.where(ends, (left**2).sum(0) / left.sum(0) + (right**2).sum(0) / np.maximum(right.sum(0), 1), -1)
            top = np.maximum.reduceat(score, first)
            hit = np.flatnonzero(score == top[node])
            at, better = hit[np.searchsorted(node[hit], every)], top > best
            best, feature, cut = np.where(better, top, best), np.where(better, f, feature), np.where(better, value[at], cut)
        split = feature >= 0
        np.add.at(decrease, feature[split], (best - purity)[split])
        rank = split.cumsum() - 1
        child = np.where(split, known + 2 * rank, 0)
        nodes.append((feature, cut, child, total[1] / total.sum(0)))
        if not split.any():
            break
        known += 2 * int(split.sum())
        stay = split[node]
        x, w, node = x[stay], w[:, stay], node[stay]
        node = 2 * rank[node] + (x[np.arange(len(x)), feature[node]] > cut[node])
        by = np.argsort(node, kind="stable")
        x, w, node = x[by], w[:, by], node[by]
    names = ("feature", "cut", "child", "chance")
    return {k: np.concatenate(v) for k, v in zip(names, zip(*nodes))} | {"decrease": np.maximum(decrease, 0)}


def leaf_of(tree: dict, x: np.ndarray) -> np.ndarray:
    """The leaf that each point reaches."""
    feature, cut, child = (np.asarray(tree[k]) for k in ("feature", "cut", "child"))
    at, going = np.zeros(len(x), int), np.arange(len(x))
    while len(going := going[feature[at[going]] >= 0]):
        node = at[going]
        at[going] = child[node] + (x[going, feature[node]] > cut[node])
    return at


def depths(tree: dict) -> list[int]:
    """How deep each node lies."""
    of = [0] * len(tree["feature"])
    for node, (feature, child) in enumerate(zip(tree["feature"], tree["child"])):
        if feature >= 0:
            of[child] = of[child + 1] = of[node] + 1
    return of


def as_points(rows: pd.DataFrame, features: list[str]) -> np.ndarray:
    return rows[features].to_numpy(float)


def with_parts(points: DataFrame, tops: list[dict], features: list[str]) -> DataFrame:
    """Every point once for each tree, with the ``part`` of the tree that it belongs to."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            x = as_points(rows, features)
            for tree, top in enumerate(tops):
                yield rows.assign(tree=tree, part=leaf_of(top, x))

    schema = points.select("*", F.lit(0).alias("tree"), F.lit(0).alias("part")).schema
    # Points take little room in files, so that few tasks would read them all, but each becomes a row for every tree.
    return points.repartition(max(1, math.ceil(points.count() / PLACED_POINTS))).mapInPandas(place, schema)


def grow_tops(points: DataFrame, features: list[str], trees: int, seed: int, max_depth: int, part_rows: int) -> list[dict]:
    """The top of each tree, from the number of rows in each combination of the features' quantile bins.

    There are few of those combinations, however many rows: two measures in 64 bins each, and a few codes.
    """
    steps = [i / TOP_BINS for i in range(1, TOP_BINS + 1)]
    edges = points.approxQuantile(features, steps, 0.1 / TOP_BINS)

    def bin_end(feature: str, ends: list[float]) -> Column:
        return F.array_min(F.filter(F.array(*map(F.lit, sorted(set(ends)))), lambda end: end >= F.col(feature))).alias(feature)

    binned = map(bin_end, features, edges)
    counts = points.select(*binned, "n", "good").groupBy(*features).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    table = counts.toArrow().to_pandas()
    x, n, good = as_points(table, features), table["n"].to_numpy(), table["good"].to_numpy()

    def top(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tree in (t for batch in batches for t in batch["id"]):
            yield pd.DataFrame([{"tree": tree, "part": TOP} | grow(x, n, good, [seed, tree], max_depth, part_rows)])

    return read_tops(points.sparkSession.range(0, trees, 1, trees).mapInPandas(top, FOREST_SCHEMA))


def read_tops(forest: DataFrame) -> list[dict]:
    """The top of each tree, sorted here: Spark would grow the trees twice, first to find the ranges to sort them by."""
    return sorted((r.asDict() for r in forest.where(F.col("part") == TOP).collect()), key=lambda top: top["tree"])


def grow_forest(rows: DataFrame, features: list[str], label: str, trees: int, seed: int, max_depth: int,
                part_rows: int = PART_ROWS) -> DataFrame:
    """The table of a forest that tells label 1 from 0, learned from all ``rows``; 2 features are tried per split."""
    points = stored(rows.groupBy(*features).agg(F.count("*").alias("n"), F.sum(label).cast("bigint").alias("good")), "points")
    whole = {"feature": [-1], "cut": [0.0], "child": [0], "chance": [0.0], "decrease": [0.0] * len(features)}
    n_rows = points.agg(F.sum("n")).first()[0]
    if not n_rows:
        raise ValueError("there are no rows to learn from")
    tops = [whole] * trees if n_rows <= part_rows else grow_tops(points, features, trees, seed, max_depth, part_rows)
    begun = [depths(top) for top in tops]

    def grow_part(key: tuple[int, int], of: pd.DataFrame) -> pd.DataFrame:
        tree, part = map(int, key)
        left = max_depth - begun[tree][part]
        grown = grow(as_points(of, features), of["n"].to_numpy(), of["good"].to_numpy(), [seed, tree, part], left)
        return pd.DataFrame([{"tree": tree, "part": part} | grown])

    # Growing takes long for the size of the points, so they are dealt out to more tasks than their size asks for.
    placed = with_parts(points, tops, features).repartition(trees, "tree", "part")
    parts = placed.groupBy("tree", "part").applyInPandas(grow_part, FOREST_SCHEMA)
    top_rows = [(t, TOP, *[top[k] for k in ("feature", "cut", "child", "chance", "decrease")]) for t, top in enumerate(tops)]
    return stored(rows.sparkSession.createDataFrame(top_rows, FOREST_SCHEMA).union(parts), "forest", ROWS_PER_FILE)


def publish_forest(forest: DataFrame, folder: str) -> str:
    """Publish the forest as a new version of the table at ``folder``; returns the version's folder."""
    return publish_table(forest, folder, ROWS_PER_FILE)


def forest_chances(forest: DataFrame, rows: DataFrame, features: list[str]) -> DataFrame:
    """``rows`` with ``probability``, the mean over all trees of the share of label 1 in the leaf that a row reaches."""
    points = stored(rows.select(*features).distinct().withColumn("point", F.monotonically_increasing_id()), "points")

    def chances(of: pd.DataFrame, tree: pd.DataFrame) -> pd.DataFrame:
        if of.empty:
            return pd.DataFrame({"point": [], "chance": []})
        part = tree.iloc[0]
        return pd.DataFrame({"point": of["point"], "chance": part["chance"][leaf_of(part, as_points(of, features))]})

    parts = forest.where(F.col("part") != TOP)
    # Trees take little room in files, so that few tasks would unpack and sort them all.
    tasks = max(1, math.ceil(parts.count() / PARTS_PER_TASK))
    placed, parts = (df.repartition(tasks, "tree", "part").groupBy("tree", "part")
                     for df in (with_parts(points, read_tops(forest), features), parts))
    scores = placed.cogroup(parts).applyInPandas(chances, "point bigint, chance double")
    means = scores.groupBy("point").agg(F.round(F.avg("chance"), 12).alias("probability"))
    # Both sides have a row for each of many students. Their files are small enough to be sent to every task, but not
    # the unpacked rows, which would all pass through Spark's driver.
    return rows.join(points.hint("merge").join(means, "point").drop("point").hint("merge"), features)


def importances(forest: DataFrame, features: list[str]) -> DataFrame:
    """Each feature's share of the impurity decrease, as the mean over all trees that have any split."""
    sums = forest.groupBy("tree").agg(*[F.sum(F.col("decrease")[i]).alias(f) for i, f in enumerate(features)])
    whole = sum((F.col(f) for f in features), F.lit(0.0))
    means = sums.where(whole > 0).agg(*[F.coalesce(F.avg(F.col(f) / whole), F.lit(0.0)).alias(f) for f in features])
    return means.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("importance")) for f in features])).alias("e")).select("e.*")
