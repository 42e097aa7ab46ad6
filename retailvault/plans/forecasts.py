"""Weekly plan (forecast) feed: supplied measures per brand, item, site and fiscal week.

Nothing is forecast here; the measures are loaded as supplied.  Every re-sent row
becomes a version (no change test).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailvault.functions.constants import ts_lit
from retailvault.functions.numbers import lenient_decimal
from retailvault.functions.times import parse_time
from retailvault.operators.history import HistorySpec, load_in_runs
from retailvault.operators.keys import assign_entity_keys
from retailvault.session import scratch_path
from retailvault.sources.tables import read_table, write_stage

MEASURES = ["sales_units", "sales_value", "receipts_units", "on_order_units", "eop_units", "markdown_value"]
ID = ["brand", "item", "site", "week_start"]
FORECAST_SPEC = HistorySpec(ids=tuple(ID), tracked=tuple(MEASURES), collapse="none", key="forecast_key")


def forecast_rows(feed: DataFrame) -> DataFrame:
    """One row per (id, start): typed measures; among differing rows the greatest measures win."""
    typed = feed.distinct().select(
        "brand", F.trim("item").alias("item"), "site",
        parse_time("week", "MM/dd/yyyy").cast("date").alias("week_start"),
        parse_time("updated", "yyyyMMddHHmmss").alias("valid_from"),
        *[lenient_decimal(m, 15, 4).alias(m) for m in MEASURES])
    pick = F.struct(*MEASURES)
    return typed.groupBy(*ID, "valid_from").agg(F.max(pick).alias("_rv_m")) \
        .select(*ID, "valid_from", *[F.col(f"_rv_m.{m}").alias(m) for m in MEASURES])


def weekly_forecast_history(spark: SparkSession, data_dir: str, split: str = "2022-07-01 00:00:00") -> DataFrame:
    """Versioned measures: what was updated before ``split``, then the later updates merged into that table."""
    early = F.coalesce(F.col("valid_from") < ts_lit(split), F.lit(True))
    table = load_in_runs(forecast_rows(read_table(spark, data_dir, "forecast_feed")), [early, ~early], FORECAST_SPEC, [*ID, "valid_from", *MEASURES],
                         scratch_path(spark, "forecast_history"))
    return table.select("forecast_key", *ID, *MEASURES, "valid_from", "valid_to")


def latest_measures(rows: DataFrame) -> DataFrame:
    """Measures of each id's latest start."""
    latest = rows.groupBy(*ID).agg(F.max(F.struct("valid_from", *MEASURES)).alias("_rv_l"))
    return latest.select(*ID, *[F.col(f"_rv_l.{m}").alias(m) for m in MEASURES])


def full_reload(batch: DataFrame, old: DataFrame | None, ids: list[str], key: str) -> DataFrame:
    """The next full table: known ids keep their key, new ids are numbered above the old maximum."""
    return assign_entity_keys(batch, ids, key, existing=old)


def weekly_forecast_full_reload(spark: SparkSession, data_dir: str, old_before: str = "2022-07-01") -> DataFrame:
    """Reload the forecast table in full after computing keys against the old table."""
    rows = forecast_rows(read_table(spark, data_dir, "forecast_feed"))
    latest = latest_measures(rows)
    work = scratch_path(spark, "forecast_reload")
    old_ids = latest.filter(F.col("week_start") < F.lit(old_before).cast("date")).select(*ID)
    old = write_stage(assign_entity_keys(old_ids, ID, "forecast_key"), f"{work}/old")
    new = full_reload(latest, old, ID, "forecast_key").select("forecast_key", *ID, "sales_units", "eop_units")
    # Keys are computed from the old table before it is replaced.
    return write_stage(new, f"{work}/new")


# Reference results in plain SQL (DuckDB dialect) over the raw tables, used by the tests.
_OPEN = "TIMESTAMP '9999-12-31 23:59:59'"
_MEASURES_SQL = ", ".join(f"TRY_CAST(trim({m}) AS DECIMAL(15,4)) AS {m}" for m in MEASURES)
_DESC = ", ".join(f"{m} DESC NULLS LAST" for m in MEASURES)
_ROWS = f"""t AS (SELECT DISTINCT brand, trim(item) AS item, site, CAST(try_strptime(trim(week), '%m/%d/%Y') AS DATE) AS week_start,
      try_strptime(trim(updated), '%Y%m%d%H%M%S') AS valid_from, {_MEASURES_SQL} FROM (SELECT DISTINCT * FROM forecast_feed)),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY brand, item, site, week_start, valid_from ORDER BY {_DESC}) AS rn
      FROM t) WHERE rn = 1)"""
_IDS = "brand NULLS FIRST, item NULLS FIRST, site NULLS FIRST, week_start NULLS FIRST"

WEEKLY_FORECAST_HISTORY_SQL = f"""
WITH {_ROWS},
f AS (SELECT *, min(coalesce(valid_from, TIMESTAMP '1900-01-01')) OVER (PARTITION BY brand, item, site, week_start) >= TIMESTAMP '2022-07-01' AS late FROM k)
SELECT dense_rank() OVER (ORDER BY late, {_IDS}) AS forecast_key, brand, item, site, week_start, {', '.join(MEASURES)}, valid_from,
  coalesce(lead(valid_from) OVER (PARTITION BY brand, item, site, week_start ORDER BY valid_from) - INTERVAL 1 SECOND, {_OPEN}) AS valid_to
FROM f
"""

WEEKLY_FORECAST_FULL_RELOAD_SQL = f"""
WITH {_ROWS},
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY brand, item, site, week_start ORDER BY valid_from DESC NULLS LAST, {_DESC}) AS n
      FROM k) WHERE n = 1)
SELECT row_number() OVER (ORDER BY coalesce(week_start < DATE '2022-07-01', false) DESC, {_IDS}) AS forecast_key,
  brand, item, site, week_start, sales_units, eop_units
FROM l
"""

REFERENCE_SQL = {
    "weekly_forecast_history": WEEKLY_FORECAST_HISTORY_SQL,
    "weekly_forecast_full_reload": WEEKLY_FORECAST_FULL_RELOAD_SQL,
}
