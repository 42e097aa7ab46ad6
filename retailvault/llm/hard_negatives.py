"""Hard negatives for contrastive training, searched with cover trees.

An anchor's positives are the rows of its own label with the greatest inner products; its hard
negatives are rows of other labels that score nearly as high as a positive, but no higher.

Every row goes into one of many small cover trees.  The vectors get one more component that makes all
norms equal, so a greater inner product means a smaller distance.  Each level of a tree covers its
points with balls of one radius, smaller from level to level, whose centres lie further apart than
that radius.  The angle between an anchor and a ball's centre bounds the inner products inside the
ball.  A search descends only into balls whose bounds meet the wanted window of scores, visits the
most promising leaves first, compares all their points exactly, and stops once no other leaf can
improve its result.  Anchors meet the trees in blocks, and each tree returns only its best rows.

Defined results: rows with a null label, a null vector or a component that is null or not finite take
no part.  Of rows with one id the one with the least label, then vector counts.  Shorter vectors are
filled up with zeros.  Rows with equal scores follow each other by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailvault.session import scratch_path
from retailvault.sources.tables import write_stage

#: Points of a tree, of a leaf, and anchors of a block.
TREE, LEAF, BLOCK = 8192, 128, 4096
#: How much smaller the balls of the next level are, and the levels after which equal points stay together.
SHRINK, LEVELS = 1.3, 24
#: Bounds are widened by this share of the greatest score, more than rounding can lose.
SLACK = 1e-9


def augmented(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """The vectors with one more component that makes all norms equal, and that norm."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    norm = np.sqrt(squares.max(initial=0.0))
    return np.column_stack([vectors, np.sqrt(np.maximum(norm * norm - squares, 0))]), norm


def cover_tree(points: np.ndarray, norm: float, leaf: int = LEAF) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Balls level by level: each one's centre (a point's number), covering radius and parent, and each point's leaf."""
    centres, radii, parents = [0], [2 * norm], [-1]
    leaf_of = np.zeros(len(points), np.int32)
    open_balls, radius = [(0, np.arange(len(points)))], 2 * norm
    for _ in range(LEVELS):
        radius, below = radius / SHRINK, []
        for ball, inside in open_balls:
            if len(inside) <= leaf:
                continue
            left, centre = inside, centres[ball]
            while len(left):  # the old centre is the first of the new ones; the others are points that no ball covers yet
                away = np.sqrt(np.maximum(2 * norm * norm - 2 * (points[left] @ points[centre]), 0))
                near = away <= radius
                near[left == centre] = True
                below.append((len(centres), left[near]))
                leaf_of[left[near]] = len(centres)
                centres.append(centre)
                radii.append(away[near].max())
                parents.append(ball)
                left = left[~near]
                centre = left[0] if len(left) else centre
        open_balls = below
    return np.array(centres, np.int32), np.array(radii), np.array(parents, np.int32), leaf_of


def plant_trees(size: int, leaf: int):
    """Rows (``id``, ``label``, ``vector``) to one row for each tree of at most ``size`` points, its arrays as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), size):
                part = batch.slice(start, size)
                ids, labels = (part.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
                points, norm = augmented(part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1))
                centres, radii, parents, leaf_of = cover_tree(points, norm, leaf)
                order = np.argsort(leaf_of, kind="stable")  # the points of a leaf lie together
                place = np.empty_like(order)
                place[order] = np.arange(len(order))
                arrays = [ids[order], labels[order], points[order], leaf_of[order], place[centres].astype(np.int32), radii, parents]
                yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in arrays], names=TREE_COLUMNS)
    return run


TREE_COLUMNS = ["ids", "labels", "points", "leaf_of", "centres", "radii", "parents"]
TREE_TYPES = [np.int64, np.int64, np.float64, np.int32, np.int32, np.float64, np.int32]


def bounds(queries: np.ndarray, centres: np.ndarray, radii: np.ndarray, norm: float) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest inner product that each query can have with a point of each ball."""
    lengths = np.sqrt(np.einsum("ij,ij->i", queries, queries))[:, None]
    scale = np.maximum(lengths * norm, np.finfo(float).tiny)
    angle = np.arccos(np.clip(queries @ centres.T / scale, -1, 1))
    reach = 2 * np.arcsin(np.clip(radii / max(2 * norm, np.finfo(float).tiny), 0, 1))
    slack = SLACK * scale
    return scale * np.cos(np.minimum(angle + reach, np.pi)) - slack, scale * np.cos(np.maximum(angle - reach, 0)) + slack


def search(tree: dict[str, np.ndarray], queries: np.ndarray, names: np.ndarray, labels: np.ndarray, low: np.ndarray,
           high: np.ndarray, count: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its best ``count`` points with a score from ``low`` to ``high``: query number, point's id, score."""
    points = tree["points"].reshape(len(tree["ids"]), -1)
    queries = np.column_stack([queries, np.zeros(len(queries))])
    norm = np.sqrt(points[0] @ points[0])
    parents = tree["parents"]
    balls = points[tree["centres"]]
    upper, meets = np.empty((len(queries), len(parents))), np.zeros((len(queries), len(parents)), bool)
    at = 0
    while at < len(parents):  # one level after the other: the parents of a level all lie before it
        to = max(at + 1, int(np.searchsorted(parents, at)))
        lower, upper[:, at:to] = bounds(queries, balls[at:to], tree["radii"][at:to], norm)
        meets[:, at:to] = (upper[:, at:to] >= low[:, None]) & (lower <= high[:, None])
        if at:
            meets[:, at:to] &= meets[:, parents[at:to]]
        at = to
    leaves, starts = np.unique(tree["leaf_of"], return_index=True)
    ends = np.append(starts[1:], len(points))
    best = np.where(meets[:, leaves], upper[:, leaves], -np.inf)
    order = np.argsort(-best, axis=1)
    best = np.take_along_axis(best, order, axis=1)
    found_query, found_point, found_score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    least = np.full(len(queries), -np.inf)  # the score that another point must reach
    done, step = 0, 4
    while done < len(leaves):
        wanted = (best[:, done:done + step] >= np.maximum(least, low)[:, None]) & (best[:, done:done + step] > -np.inf)
        if not wanted[:, 0].any():
            break
        who, rank = np.nonzero(wanted)
        leaf = order[who, done + rank]
        by_leaf = np.argsort(leaf, kind="stable")
        who, leaf = who[by_leaf], leaf[by_leaf]
        new = [(found_query, found_point, found_score)]
        for group in np.split(np.arange(len(leaf)), np.flatnonzero(np.diff(leaf)) + 1):
            asking, inside = who[group], slice(starts[leaf[group[0]]], ends[leaf[group[0]]])
            scores = queries[asking] @ points[inside].T
            fits = (scores >= np.maximum(least, low)[asking, None]) & (scores <= high[asking, None])
            fits &= (tree["labels"][inside] == labels[asking, None]) == same_label
            fits &= tree["ids"][inside] != names[asking, None]
            q, p = np.nonzero(fits)
            new.append((asking[q], tree["ids"][inside][p], scores[q, p]))
        found_query, found_point, found_score = (np.concatenate(x) for x in zip(*new))
        ranked = np.lexsort((found_point, -found_score, found_query))
        found_query, found_point, found_score = found_query[ranked], found_point[ranked], found_score[ranked]
        position = np.arange(len(found_query)) - np.searchsorted(found_query, found_query)
        full = position == count - 1
        least[found_query[full]] = found_score[full]
        kept = position < count
        found_query, found_point, found_score = found_query[kept], found_point[kept], found_score[kept]
        done, step = done + step, 2 * step
    return found_query, found_point, found_score


def search_trees(count: int, same_label: bool):
    """Pairs of a tree and a block of anchors to each anchor's best rows in the tree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tree = {c: np.frombuffer(row[c], t) for c, t in zip(TREE_COLUMNS, TREE_TYPES)}
                asked = row["anchors"]
                names, labels = (np.array([a[c] for a in asked], np.int64) for c in ("id", "label"))
                low, high = (np.array([a[c] for a in asked], float) for c in ("low", "high"))
                vectors = np.array([a["vector"] for a in asked], float)
                query, point, score = search(tree, vectors, names, labels, low, high, count, same_label)
                yield pa.RecordBatch.from_arrays([pa.array(names[query]), pa.array([asked[i]["positive_id"] for i in query], pa.int64()),
                                                  pa.array(point), pa.array(score)], names=["anchor_id", "positive_id", "found_id", "score"])
    return run


def best_rows(trees: DataFrame, anchors: DataFrame, count: int, same_label: bool) -> DataFrame:
    """The first ``count`` rows for each anchor and positive over all trees, with their ``rank``."""
    numbered = anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.greatest(F.lit(1), F.lit(anchors.count() // BLOCK))))
    blocks = numbered.groupBy("block").agg(F.collect_list(F.struct(*anchors.columns)).alias("anchors"))
    pairs = trees.crossJoin(blocks).drop("block")  # every anchor is a query against all rows, block by block
    found = pairs.mapInArrow(search_trees(count, same_label), "anchor_id long, positive_id long, found_id long, score double")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: float = 80,
                   most_percent: float = 100, tree: int = TREE, leaf: int = LEAF) -> DataFrame:
    """Hard negatives for the rows whose ``id`` is in ``anchors``.

    ``rows`` has ``id`` (long), ``label`` (long) and ``vector`` (array<double>).  Each anchor's first ``positives``
    rows of its label are found first; then for each of them the first ``negatives`` rows of other labels that
    score from ``least_percent`` to ``most_percent`` per cent of it.  ``tree`` and ``leaf`` are the most points of each.
    """
    spark = rows.sparkSession
    finite = ~F.exists("vector", lambda x: F.coalesce(x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")), F.lit(True)))
    valid = rows.select("id", "label", "vector").filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()).filter(finite)
    width = valid.agg(F.max(F.size("vector"))).first()[0] or 1
    filled = F.when(F.size("vector") == width, F.col("vector")).otherwise(
        F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))))
    one_each = valid.select("id", F.struct("label", filled.alias("vector")).alias("row")).groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")
    trees = write_stage(one_each.mapInArrow(plant_trees(tree, leaf), ", ".join(f"{c} binary" for c in TREE_COLUMNS)), scratch_path(spark, "cover-trees"))
    asked = write_stage(one_each.join(anchors.select("id").distinct(), "id", "left_semi"), scratch_path(spark, "anchors"))

    everything = asked.select("id", "label", "vector", F.lit(None).cast("long").alias("positive_id"),
                              F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    same = write_stage(best_rows(trees, everything, positives, True).select(
        F.col("anchor_id").alias("id"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")), scratch_path(spark, "positives"))
    low, high = F.col("positive_score") * least_percent / 100, F.col("positive_score") * most_percent / 100
    windows = same.filter(low <= high).join(asked, "id").select("id", "label", "vector", "positive_id", low.alias("low"), high.alias("high"))
    found = best_rows(trees, windows, negatives, False)
    return found.join(same.withColumnRenamed("id", "anchor_id"), ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
