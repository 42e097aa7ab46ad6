"""Exact quantiles of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_quantiles(rows: DataFrame, keys: Sequence[str], value: str, percents: dict[str, int]) -> DataFrame:
    """Per group, the smallest ``value`` that at least so many per cent of the group's values do not exceed.

    ``percents`` names the result columns.  Values are counted per whole number first; only the values around the wanted
    rank are then ordered, so no task sorts a whole group.  NULL values are left out; ``keys`` must not be NULL.
    """
    keys = list(keys)
    counts = rows.filter(F.col(value).isNotNull()).groupBy(*keys, F.floor(value).alias("_rv_whole"), value).agg(F.count("*").alias("_rv_n"))
    wholes = counts.groupBy(*keys, "_rv_whole").agg(F.sum("_rv_n").alias("_rv_n"))
    up_to = F.sum("_rv_n").over(Window.partitionBy(*keys).orderBy("_rv_whole"))
    total = F.sum("_rv_n").over(Window.partitionBy(*keys))
    placed = wholes.select(*keys, "_rv_whole", (up_to - F.col("_rv_n")).alias("_rv_before"), up_to.alias("_rv_up_to"), total.alias("_rv_total"))
    ranks = F.array(*[F.struct(F.lit(name).alias("name"), F.ceil(F.col("_rv_total") * p / 100).alias("rank")) for name, p in percents.items()])
    wanted = placed.select("*", F.explode(ranks).alias("_rv_want")).filter("_rv_before < _rv_want.rank AND _rv_want.rank <= _rv_up_to")
    near = counts.join(wanted.select(*keys, "_rv_whole", "_rv_before", "_rv_want"), [*keys, "_rv_whole"])
    reached = F.col("_rv_before") + F.sum("_rv_n").over(Window.partitionBy(*keys, "_rv_want.name").orderBy(value))
    found = near.withColumn("_rv_reached", reached).filter("_rv_reached >= _rv_want.rank")
    return found.groupBy(*keys).agg(*[F.min(F.when(F.col("_rv_want.name") == name, F.col(value))).alias(name) for name in percents])


def join_figures(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Frames with one row for each group, side by side; groups that the first frame lacks are left out."""
    return reduce(lambda left, right: left.join(right, list(keys), "left"), frames)
