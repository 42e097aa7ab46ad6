"""Change detection against the current version of a versioned table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailvault.functions.constants import open_end
from retailvault.operators.history import join_ids


def detect_changes(batch: DataFrame, target: DataFrame, ids: Sequence[str], tracked: Sequence[str],
                   key: str | None = None, end: str = "valid_to", flag: str | None = None) -> DataFrame:
    """Batch rows that are new or whose tracked values differ from the entity's current version.

    Values compare as a struct (NULL equals NULL, NULL differs from 0 or '').  The
    existing key is carried over (NULL for new entities).  With ``flag`` set, a column
    labels new rows ``I`` and changed rows ``U``.
    """
    current = target.filter(F.col(end) == open_end())
    cols = [*ids, F.struct(*tracked).alias("_rv_cur")]
    if key:
        cols.append(F.col(key).alias("_rv_key"))
    cur = current.select(*cols).dropDuplicates(list(ids))
    joined = join_ids(batch, cur, list(ids), "left")
    changed = F.col("_rv_cur").isNull() | ~F.col("_rv_cur").eqNullSafe(F.struct(*tracked))
    out = joined.filter(changed)
    if flag:
        out = out.withColumn(flag, F.when(F.col("_rv_cur").isNull(), F.lit("I")).otherwise(F.lit("U")))
    if key:
        out = out.withColumn(key, F.col("_rv_key"))
    return out.drop("_rv_cur", "_rv_key")


def detect_newer_changes(batch: DataFrame, current: DataFrame, ids: Sequence[str], compare: Sequence[str],
                         start: str) -> DataFrame:
    """Batch rows differing in any compared column (each column separately, NULL equal) from the
    current row and starting strictly after it."""
    cur = current.select(*ids, F.struct(*compare).alias("_rv_cur"), F.col(start).alias("_rv_start"))
    joined = batch.join(cur, list(ids), "inner")
    differs = ~F.col("_rv_cur").eqNullSafe(F.struct(*compare))
    return joined.filter(differs & (F.col(start) > F.col("_rv_start"))).drop("_rv_cur", "_rv_start")
