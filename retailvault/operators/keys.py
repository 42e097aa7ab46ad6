"""Surrogate keys: consecutive numbering without funnelling rows through one task.

A global ``row_number()`` over an unpartitioned window moves every row to a single
task.  Instead the rows are range-partitioned by the ordering columns (a global
sort), each partition is tagged with its index and a per-partition row position,
and the result is materialised so the sampled range bounds cannot change on
recomputation.  Per-partition counts (one row per partition, a bounded size) give
each partition's offset, which is broadcast back.  The numbers equal a global rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailvault.session import materialize


def consecutive_numbers(df: DataFrame, order: Sequence, name: str, base: Column | int = 0) -> DataFrame:
    """Add ``name`` = base + 1, 2, ... following ``order``, which must be a total order over ``df``."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = (
        df.orderBy(*order_cols)
        .withColumn("_rv_part", F.spark_partition_id())
        .withColumn("_rv_pos", F.monotonically_increasing_id())
    )
    tagged = materialize(tagged)
    # One row per partition: its size and first position; bounded by the partition count.
    bounds = tagged.groupBy("_rv_part").agg(F.count(F.lit(1)).alias("_rv_cnt"), F.min("_rv_pos").alias("_rv_first"))
    prior = Window.orderBy("_rv_part").rowsBetween(Window.unboundedPreceding, -1)
    bounds = bounds.withColumn("_rv_offset", F.coalesce(F.sum("_rv_cnt").over(prior), F.lit(0)))
    base_col = base if isinstance(base, Column) else F.lit(base)
    return (
        tagged.join(F.broadcast(bounds.select("_rv_part", "_rv_first", "_rv_offset")), "_rv_part")
        .withColumn(name, (base_col + F.col("_rv_offset") + F.col("_rv_pos") - F.col("_rv_first") + 1).cast("long"))
        .drop("_rv_part", "_rv_pos", "_rv_first", "_rv_offset")
    )


def max_key(existing: DataFrame | None, key: str) -> Column:
    """The existing maximum key as a scalar subquery-free literal column (0 when empty)."""
    if existing is None:
        return F.lit(0).cast("long")
    value = existing.agg(F.max(key).alias("m")).collect()[0]["m"]
    return F.lit(value or 0).cast("long")


def assign_entity_keys(
    df: DataFrame,
    ids: Sequence[str],
    key: str,
    existing: DataFrame | None = None,
    order: Sequence | None = None,
    above: int | None = None,
    entities: DataFrame | None = None,
) -> DataFrame:
    """Give every row the key of its entity.

    Known entities (present in ``existing`` with ``ids`` and ``key``) keep their key.
    New entities are numbered above the existing maximum in ``order`` (default: the
    ids ascending), with no gaps, so all versions of one entity share a key.  Give the
    table's greatest key as ``above`` where ``existing`` is only a part of it.  ``df`` is
    computed once for its ids and once for its rows; where another frame has the same entities
    and costs less, give it as ``entities`` and the ids come from there.
    """
    ids = list(ids)
    distinct_ids = (df if entities is None else entities).select(*ids).distinct()
    if existing is not None:
        known = existing.select(*ids, key).dropDuplicates(ids)
        new_ids = distinct_ids.join(known.select(*ids), on=_null_safe_on(distinct_ids, known, ids), how="left_anti")
    else:
        known = None
        new_ids = distinct_ids
    base = above if above is not None else max_key(existing, key) if existing is not None else 0
    numbered = consecutive_numbers(new_ids, list(order or ids), key, base)
    mapping = numbered if known is None else known.unionByName(numbered)
    return join_null_safe(df, mapping, ids, "left")


def _null_safe_on(left: DataFrame, right: DataFrame, ids: Sequence[str]):
    cond = None
    for c in ids:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def join_null_safe(left: DataFrame, right: DataFrame, ids: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``ids`` treating NULL as equal to NULL, keeping the left's id columns."""
    renamed = right.select(*[F.col(c).alias(f"_rv_r_{c}") for c in ids], *[c for c in right.columns if c not in ids])
    cond = None
    for c in ids:
        part = left[c].eqNullSafe(renamed[f"_rv_r_{c}"])
        cond = part if cond is None else cond & part
    out = left.join(renamed, cond, how)
    return out.drop(*[f"_rv_r_{c}" for c in ids])
