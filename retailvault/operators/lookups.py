"""Dimension lookups: natural id to surrogate key.

A lookup first cuts the dimension to one row per natural id (current rows, an
optional scope filter, the greatest key among several), so joining it never adds
or removes fact rows.  The cut dimension is a grouped aggregate; Spark broadcasts
it only when adaptive execution measures it small enough, else it sort-merge
joins, with skew splitting for hot ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailvault.functions.constants import UNKNOWN_KEY, open_end


def key_map(
    dim: DataFrame,
    on: Sequence[str],
    key: str,
    where: Column | None = None,
    current_only: bool = True,
    end: str = "valid_to",
    pick: str = "max",
) -> DataFrame:
    """One row per natural id: ``on`` columns and the chosen ``key`` (greatest by default)."""
    rows = dim.filter(F.col(end) == open_end()) if current_only else dim
    if where is not None:
        rows = rows.filter(where)
    agg = F.max(key) if pick == "max" else F.min(key)
    return rows.groupBy(*on).agg(agg.alias(key))


def lookup_key(
    df: DataFrame,
    mapping: DataFrame,
    left_on: Sequence[Column | str],
    right_on: Sequence[str],
    key: str,
    out: str | None = None,
    default: int | None = UNKNOWN_KEY,
) -> DataFrame:
    """Left join ``df`` to a one-row-per-id ``mapping``; a miss gives ``default`` (-1)."""
    out = out or key
    tmp = [f"_rv_lk_{i}" for i in range(len(right_on))]
    m = mapping.select(*[F.col(c).alias(t) for c, t in zip(right_on, tmp)], F.col(key).alias("_rv_lk_key"))
    cond = None
    for lo, t in zip(left_on, tmp):
        lc = F.col(lo) if isinstance(lo, str) else lo
        part = lc == m[t]
        cond = part if cond is None else cond & part
    joined = df.join(m, cond, "left")
    value = F.col("_rv_lk_key") if default is None else F.coalesce(F.col("_rv_lk_key"), F.lit(default).cast("long"))
    return joined.withColumn(out, value).drop(*tmp, "_rv_lk_key")


def lookup_scoped(df: DataFrame, mapping: DataFrame, id_col: str, scope_col: Column, key: str, out: str | None = None,
                  dim_id: str = "item_id", dim_scope: str = "market") -> DataFrame:
    """Lookup by (id, scope) where the scope expression carries its own default (e.g. market USA)."""
    return lookup_key(df, mapping, [id_col, scope_col], [dim_id, dim_scope], key, out)


def preferred_rows(dim: DataFrame, on: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Cut a dimension to one preferred row per id by ``order`` (first wins)."""
    w = Window.partitionBy(*on).orderBy(*order)
    return dim.withColumn("_rv_rn", F.row_number().over(w)).filter("_rv_rn = 1").drop("_rv_rn")


def lookup_union(df: DataFrame, lists: Sequence[DataFrame], left_on: str, right_on: str, out: str = "known") -> DataFrame:
    """Flag ids found in the union of several id lists (stores and ship nodes together)."""
    ids = lists[0].select(F.col(right_on).alias("_rv_u"))
    for other in lists[1:]:
        ids = ids.unionByName(other.select(F.col(right_on).alias("_rv_u")))
    ids = ids.distinct().withColumn("_rv_hit", F.lit(True))
    joined = df.join(ids, F.col(left_on) == F.col("_rv_u"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_rv_hit"), F.lit(False))).drop("_rv_u", "_rv_hit")


def only_new(df: DataFrame, existing: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows whose ``on`` id is absent from ``existing`` (anti join)."""
    return df.join(existing.select(*on).distinct(), list(on), "left_anti")


def resolve_link(df: DataFrame, link_col: str, target_map: DataFrame, batch_map: DataFrame, id_col: str, key: str,
                 out: str) -> DataFrame:
    """Key of a linked row: NULL without a link; else the target's key, then this batch's, then -1."""
    t = target_map.select(F.col(id_col).alias("_rv_t_id"), F.col(key).alias("_rv_t_key"))
    b = batch_map.select(F.col(id_col).alias("_rv_b_id"), F.col(key).alias("_rv_b_key"))
    joined = df.join(t, F.col(link_col) == F.col("_rv_t_id"), "left").join(b, F.col(link_col) == F.col("_rv_b_id"), "left")
    value = F.when(F.col(link_col).isNull(), F.lit(None).cast("long")).otherwise(
        F.coalesce(F.col("_rv_t_key"), F.col("_rv_b_key"), F.lit(UNKNOWN_KEY).cast("long")))
    return joined.withColumn(out, value).drop("_rv_t_id", "_rv_t_key", "_rv_b_id", "_rv_b_key")
