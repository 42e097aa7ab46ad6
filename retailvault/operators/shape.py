"""Column mapping, typing, nested access and small join patterns shared by the loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from retailvault.functions.constants import OPEN_END, ts_lit
from retailvault.functions.text import blank_to_null


def _field_type(schema: StructType, path: str) -> DataType | None:
    """Type of a dotted field path, or None when the schema lacks it."""
    current: DataType = schema
    for part in path.split("."):
        if not isinstance(current, StructType) or part not in current.fieldNames():
            return None
        current = current[part].dataType
    return current


def optional_field(df: DataFrame, path: str, dtype: str = "string") -> Column:
    """The nested field when the schema has it, else a typed NULL (event schemas drift)."""
    if _field_type(df.schema, path) is None:
        return F.lit(None).cast(dtype)
    return F.col(path)


def flatten_paths(df: DataFrame, paths: dict[str, str], dtypes: dict[str, str] | None = None) -> DataFrame:
    """Nested fields to flat columns: {output name: dotted path}; missing paths become typed NULLs."""
    dtypes = dtypes or {}
    return df.select(*[optional_field(df, p, dtypes.get(name, "string")).alias(name) for name, p in paths.items()])


def map_columns(df: DataFrame, mapping: dict[str, str], constants: dict | None = None, run_ts: str | None = None,
                types: dict[str, str] | None = None) -> DataFrame:
    """One select that renames source columns ({target: source}), adds constants, the open end
    (``valid_to``) and the run time (``inserted_at``/``updated_at``).  Source columns the feed
    lacks become typed NULLs."""
    types = types or {}
    cols = [optional_field(df, src, types.get(tgt, "string")).alias(tgt) for tgt, src in mapping.items()]
    cols += [F.lit(v).alias(k) for k, v in (constants or {}).items()]
    if run_ts is not None:
        cols += [ts_lit(OPEN_END).alias("valid_to"), ts_lit(run_ts).alias("inserted_at"), ts_lit(run_ts).alias("updated_at")]
    return df.select(*cols)


def project_typed(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
    """SQL expressions per output column (trims, ``try_cast`` and the like), as one projection."""
    return df.selectExpr(*[f"{e} AS `{name}`" for name, e in exprs.items()])


def conform_to_schema(df: DataFrame, schema: StructType, defaults: dict | None = None) -> DataFrame:
    """Widen a narrow feed to a shared table schema: present columns are cast, missing ones get the
    default (e.g. -1 for keys) or a typed NULL."""
    defaults = defaults or {}
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            cols.append(F.lit(defaults[f.name]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def apply_sql(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Run a user's query over named frames as one step (``{name}`` placeholders in the text)."""
    return spark.sql(sql, **frames)


def stamp_audit(df: DataFrame, run_ts: str, inserted: str = "inserted_at", updated: str = "updated_at") -> DataFrame:
    """Keep an existing insert time (else the run time); always reset the update time."""
    ins = F.coalesce(F.col(inserted), ts_lit(run_ts)) if inserted in df.columns else ts_lit(run_ts)
    return df.withColumn(inserted, ins).withColumn(updated, ts_lit(run_ts))


def choose_start(created: Column, modified: Column, is_first: Column, run_ts: str | None = None) -> Column:
    """A first version starts at creation; later ones at the modify time (or the run time)."""
    later = modified if run_ts is None else F.coalesce(modified, ts_lit(run_ts))
    return F.when(is_first, created).otherwise(later)


def enrich(df: DataFrame, joins: Sequence[tuple[DataFrame, list | Column, str]]) -> DataFrame:
    """An ordered chain of joins (default left); a later join may use columns an earlier one added."""
    out = df
    for step in joins:
        other, on = step[0], step[1]
        how = step[2] if len(step) > 2 else "left"
        out = out.join(other, on, how)
    return out


def lookup_calendar(df: DataFrame, calendar: DataFrame, date_col: str, start: str = "start_date",
                    end: str | None = "end_date", key: str = "week_key") -> DataFrame:
    """Fiscal period key of a date.  The calendar has one row per period (a few hundred rows per
    decade), a bound that makes the broadcast safe.  With ``end`` the date falls in [start, end];
    without it the date must equal the period start."""
    cal = F.broadcast(calendar.select(F.col(start).alias("_rv_s"), *( [F.col(end).alias("_rv_e")] if end else []),
                                      F.col(key).alias(key)))
    cond = (F.col(date_col) >= F.col("_rv_s")) & (F.col(date_col) <= F.col("_rv_e")) if end else F.col(date_col) == F.col("_rv_s")
    return df.join(cal, cond, "left").drop("_rv_s", *(["_rv_e"] if end else []))


def fill_from(primary: DataFrame, secondary: DataFrame, on: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per column, take the secondary source's value where the primary's is blank; then de-duplicate.

    ``secondary`` must hold at most one row per ``on`` key (cut it first, e.g. latest per key).
    """
    sec = secondary.select(*on, *[F.col(c).alias(f"_rv_f_{c}") for c in cols])
    joined = primary.join(sec, list(on), "left")
    for c in cols:
        joined = joined.withColumn(c, F.coalesce(blank_to_null(F.col(c)), F.col(f"_rv_f_{c}")))
    return joined.drop(*[f"_rv_f_{c}" for c in cols]).distinct()


def join_linked(lines: DataFrame, link_col: str, id_col: str, cols: Sequence[str], prefix: str = "linked_") -> DataFrame:
    """Attach the linked row's columns (a return line's original sale line) via an aliased self join."""
    other = lines.select(F.col(id_col).alias("_rv_link_id"), *[F.col(c).alias(f"{prefix}{c}") for c in cols])
    return lines.join(other, F.col(link_col) == F.col("_rv_link_id"), "left").drop("_rv_link_id")


def prefer_newer(a: DataFrame, b: DataFrame, on: Sequence[str], ts: str, cols: Sequence[str]) -> DataFrame:
    """Full join of two sources; ``b`` wins only when strictly newer, a missing side counting as 1900."""
    floor = ts_lit("1900-01-01 00:00:00")
    aa = a.select(*on, *[F.col(c).alias(f"_rv_a_{c}") for c in [ts, *cols]])
    bb = b.select(*on, *[F.col(c).alias(f"_rv_b_{c}") for c in [ts, *cols]])
    j = aa.join(bb, list(on), "full")
    b_wins = F.coalesce(F.col(f"_rv_b_{ts}"), floor) > F.coalesce(F.col(f"_rv_a_{ts}"), floor)
    return j.select(*on, *[F.when(b_wins, F.col(f"_rv_b_{c}")).otherwise(F.col(f"_rv_a_{c}")).alias(c) for c in [ts, *cols]])


def join_on_choice(stock: DataFrame, moves: DataFrame, store_col: str, warehouse_col: str, move_col: str,
                   how: str = "left_semi") -> DataFrame:
    """Join on the store unless it is -1, else on the warehouse."""
    key = F.when(F.col(store_col) != -1, F.col(store_col)).otherwise(F.col(warehouse_col))
    keyed = stock.withColumn("_rv_site", key)
    return keyed.join(moves.select(F.col(move_col).alias("_rv_site")).distinct(), "_rv_site", how).drop("_rv_site")


def forward_fill(df: DataFrame, ids: Sequence[str], order: Sequence, cols: Sequence[str]) -> DataFrame:
    """Carry the last non-blank value of each listed column into later rows of the same entity."""
    w = Window.partitionBy(*ids).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = df
    for c in cols:
        out = out.withColumn(c, F.last(blank_to_null(F.col(c)), ignorenulls=True).over(w))
    return out


def running_total(df: DataFrame, ids: Sequence[str], order: str, col: str, out: str) -> DataFrame:
    """Cumulative sum per entity in time order; rows with equal times share a total (range frame)."""
    w = Window.partitionBy(*ids).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(col).over(w))


def partition_min(df: DataFrame, ids: Sequence[str], value: Column, out: str) -> DataFrame:
    """The entity's minimum of ``value`` shown on each of its rows."""
    return df.withColumn(out, F.min(value).over(Window.partitionBy(*ids)))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` (a top-k report; Spark keeps a per-task heap of ``k`` rows)."""
    return df.orderBy(*order).limit(k)


def groups_having(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column], predicate: Column) -> DataFrame:
    """Grouped aggregate filtered after aggregation."""
    return df.groupBy(*keys).agg(*aggs).filter(predicate)


def table_scalar(df: DataFrame, agg: Column):
    """An ungrouped aggregate's value (one row through the driver)."""
    return df.agg(agg.alias("v")).collect()[0]["v"]


def pivot_attributes(df: DataFrame, keys: Sequence[str], name: str, value: str, names: Sequence[str]) -> DataFrame:
    """One ``max(value)`` column for each of the given attribute names."""
    return df.groupBy(*keys).pivot(name, list(names)).agg(F.max(value))
