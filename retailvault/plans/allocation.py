"""Allocation of stock to stores: versioned settings, and two tables that every extract replaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailvault.functions.ids import pad_id
from retailvault.functions.times import parse_time
from retailvault.operators.history import HistorySpec
from retailvault.operators.keys import consecutive_numbers
from retailvault.operators.lookups import key_map, lookup_key
from retailvault.operators.quality import check_nulls, check_unique, run_checks
from retailvault.plans.erp import assert_checks
from retailvault.plans.purchasing import SPLIT, load_checked, record_rows
from retailvault.session import scratch_path
from retailvault.sources.parts import read_parts, write_parts
from retailvault.sources.tables import read_table, write_stage

SETTING_SPEC = HistorySpec(ids=("brand", "item", "site"), tracked=("strategy", "demand_type", "presentation_max", "hold_back"), collapse="none",
                           key="strategy_key")


def trimmed(rows: DataFrame) -> DataFrame:
    """Texts without outer spaces."""
    return rows.withColumns({c: F.trim(c) for c, kind in rows.dtypes if kind == "string"})


def master_keys(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return key_map(read_table(spark, data_dir, "merch_master"), ["entity_id"], "entity_key", where=F.col("kind") == kind)


def allocation_strategy(spark: SparkSession, data_dir: str, split: str = SPLIT) -> DataFrame:
    """Settings per brand, item and site, a version for each file; ids are tried as item and placeholder, store and warehouse."""
    given = trimmed(record_rows(read_table(spark, data_dir, "merch_feed"), "allocation_setting"))
    rows = given.select(
        "brand", "item", pad_id("site", 4, trim=False).alias("site"), parse_time("updated", "yyyyMMddHHmmss").alias("valid_from"), "strategy", "demand_type",
        F.when(F.col("presentation_max").rlike(r"^[+-]?[0-9]+$"), F.col("presentation_max").try_cast("int")).alias("presentation_max"),
        F.col("hold_back").try_cast("decimal(15,4)").alias("hold_back"))
    sites = read_table(spark, data_dir, "site_master")
    lookups = [
        ("item", key_map(read_table(spark, data_dir, "item_master"), ["item_id"], "item_key", where=F.col("market") == "USA"), "item_id", "item_key", "item_key"),
        ("item", master_keys(spark, data_dir, "PLACEHOLDER"), "entity_id", "entity_key", "placeholder_key"),
        ("site", key_map(sites, ["location_id"], "location_key", where=F.col("location_type") == "STORE"), "location_id", "location_key", "store_key"),
        ("site", key_map(sites, ["location_id"], "location_key", where=F.col("location_type").isin("WAREHOUSE", "DC")), "location_id", "location_key",
         "warehouse_key")]

    def finish(versions: DataFrame) -> DataFrame:
        for given_id, keys, natural, key, out in lookups:
            versions = lookup_key(versions, keys, [given_id], [natural], key, out=out)
        return versions

    table = load_checked(rows, SETTING_SPEC, "allocation_settings", split, finish)
    return table.select("strategy_key", "brand", "item", "site", "item_key", "placeholder_key", "store_key", "warehouse_key", *SETTING_SPEC.tracked,
                        "valid_from", "valid_to")


def replace_table(rows: DataFrame, path: str, key: str, ids: list[str]) -> DataFrame:
    """Number the rows, check their ids and keys, and make them the whole content of the table at ``path``."""
    spark = rows.sparkSession
    numbered = write_stage(consecutive_numbers(rows, rows.columns, key), scratch_path(spark, "reload"))
    assert_checks(run_checks([check_nulls(numbered, "null_id", ids), check_unique(numbered, "repeated_key", [key], current_only=False)]))
    write_parts(numbered, path, F.lit("all"))
    return read_parts(spark, path)


def reload_schedules(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    rows = trimmed(record_rows(read_table(spark, data_dir, "merch_feed"), "allocation_schedule")).distinct()
    keyed = lookup_key(rows, master_keys(spark, data_dir, "ALLOCATION"), ["allocation_id"], ["entity_id"], "entity_key", out="allocation_key")
    return replace_table(keyed, path, "status_key", ["schedule_id"])


def allocation_schedule_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and totals of every scheduled allocation run, replaced by each extract."""
    return reload_schedules(spark, data_dir, scratch_path(spark, "allocation_schedules")).select(
        "status_key", "schedule_id", "allocation_id", "allocation_key", "status", "item_count", "store_count", "total_qty", "created_at")


def allocation_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocation lines with the keys of all that they name; the schedules are reloaded beside them."""
    path = scratch_path(spark, "allocation_details")
    reload_schedules(spark, data_dir, f"{path}/schedules")
    rows = trimmed(record_rows(read_table(spark, data_dir, "merch_feed"), "allocation_line")).distinct()
    keyed = lookup_key(rows, master_keys(spark, data_dir, "ALLOCATION"), ["allocation_id"], ["entity_id"], "entity_key", out="allocation_key")
    keyed = lookup_key(keyed, master_keys(spark, data_dir, "PURCHASE_ORDER"), ["po_id"], ["entity_id"], "entity_key", out="po_key")
    keyed = lookup_key(keyed, key_map(read_table(spark, data_dir, "item_master"), ["item_id"], "item_key", where=F.col("market") == "USA"),
                       ["item_id"], ["item_id"], "item_key")
    keyed = lookup_key(keyed, key_map(read_table(spark, data_dir, "site_master"), ["location_id"], "location_key"), ["location_id"], ["location_id"],
                       "location_key")
    return replace_table(keyed, f"{path}/lines", "detail_key", ["line_id"]).select(
        "detail_key", "line_id", "allocation_id", "allocation_key", "item_id", "item_key", "po_id", "po_key", "location_id", "location_key",
        "release_date", "allocated_qty")


# Reference results in plain SQL (DuckDB dialect) over the raw tables, used by the tests.
_OPEN = "TIMESTAMP '9999-12-31 23:59:59'"


def _keys(name: str, table: str, natural: str, key: str, where: str) -> str:
    return f"{name} AS (SELECT {natural} AS id, max({key}) AS k FROM {table} WHERE valid_to = {_OPEN} AND {where} GROUP BY 1)"


def _all_rows(columns: str) -> str:
    return ", ".join(f"{c.strip()} NULLS FIRST" for c in columns.split(","))


_ITEM = _keys("i", "item_master", "item_id", "item_key", "market = 'USA'")
_ALLOCATION = _keys("a", "merch_master", "entity_id", "entity_key", "kind = 'ALLOCATION'")

ALLOCATION_STRATEGY_SQL = f"""
WITH r AS (SELECT trim(x.brand, ' ') AS brand, trim(x.item, ' ') AS item, CASE WHEN length(trim(x.site, ' ')) >= 4 THEN trim(x.site, ' ') ELSE lpad(trim(x.site, ' '), 4, '0') END AS site,
    CAST(try_strptime(trim(x.updated, ' '), '%Y%m%d%H%M%S') AS TIMESTAMP) AS valid_from, trim(x.strategy, ' ') AS strategy, trim(x.demand_type, ' ') AS demand_type,
    CASE WHEN regexp_full_match(trim(x.presentation_max, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(x.presentation_max, ' ') AS INTEGER) END AS presentation_max,
    TRY_CAST(trim(x.hold_back, ' ') AS DECIMAL(15,4)) AS hold_back FROM (SELECT allocation_setting AS x FROM merch_feed WHERE allocation_setting IS NOT NULL)),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY brand, item, site, valid_from ORDER BY strategy DESC NULLS LAST, demand_type DESC NULLS LAST,
    presentation_max DESC NULLS LAST, hold_back DESC NULLS LAST) AS n FROM r WHERE brand IS NOT NULL AND item IS NOT NULL AND site IS NOT NULL AND valid_from IS NOT NULL) WHERE n = 1),
k AS (SELECT brand, item, site, row_number() OVER (ORDER BY min(valid_from) >= TIMESTAMP '2022-07-01', brand, item, site) AS strategy_key FROM b GROUP BY 1, 2, 3),
{_ITEM}, {_keys('p', 'merch_master', 'entity_id', 'entity_key', "kind = 'PLACEHOLDER'")},
{_keys('s', 'site_master', 'location_id', 'location_key', "location_type = 'STORE'")},
{_keys('w', 'site_master', 'location_id', 'location_key', "location_type IN ('WAREHOUSE', 'DC')")}
SELECT strategy_key, brand, item, site, coalesce(i.k, -1) AS item_key, coalesce(p.k, -1) AS placeholder_key, coalesce(s.k, -1) AS store_key,
  coalesce(w.k, -1) AS warehouse_key, strategy, demand_type, presentation_max, hold_back, valid_from,
  coalesce(lead(valid_from) OVER (PARTITION BY brand, item, site ORDER BY valid_from) - INTERVAL 1 SECOND, {_OPEN}) AS valid_to
FROM b JOIN k USING (brand, item, site) LEFT JOIN i ON i.id = item LEFT JOIN p ON p.id = item LEFT JOIN s ON s.id = site LEFT JOIN w ON w.id = site
"""

_SCHEDULE = "schedule_id, allocation_id, status, item_count, store_count, total_qty, created_at, allocation_key"
ALLOCATION_SCHEDULE_STATUS_SQL = f"""
WITH {_ALLOCATION}, r AS (SELECT DISTINCT trim(x.schedule_id, ' ') AS schedule_id, trim(x.allocation_id, ' ') AS allocation_id, trim(x.status, ' ') AS status, x.item_count AS item_count,
    x.store_count AS store_count, x.total_qty AS total_qty, x.created_at AS created_at FROM (SELECT allocation_schedule AS x FROM merch_feed WHERE allocation_schedule IS NOT NULL)),
k AS (SELECT r.*, coalesce(a.k, -1) AS allocation_key FROM r LEFT JOIN a ON a.id = allocation_id)
SELECT row_number() OVER (ORDER BY {_all_rows(_SCHEDULE)}) AS status_key, {_SCHEDULE} FROM k
"""

_DETAIL = "line_id, allocation_id, item_id, po_id, location_id, release_date, allocated_qty, allocation_key, po_key, item_key, location_key"
ALLOCATION_DETAILS_SQL = f"""
WITH {_ALLOCATION}, {_ITEM}, {_keys('p', 'merch_master', 'entity_id', 'entity_key', "kind = 'PURCHASE_ORDER'")},
{_keys('s', 'site_master', 'location_id', 'location_key', 'true')},
r AS (SELECT DISTINCT trim(x.line_id, ' ') AS line_id, trim(x.allocation_id, ' ') AS allocation_id, trim(x.item_id, ' ') AS item_id, trim(x.po_id, ' ') AS po_id,
    trim(x.location_id, ' ') AS location_id, x.release_date AS release_date, x.allocated_qty AS allocated_qty FROM (SELECT allocation_line AS x FROM merch_feed WHERE allocation_line IS NOT NULL)),
k AS (SELECT r.*, coalesce(a.k, -1) AS allocation_key, coalesce(p.k, -1) AS po_key, coalesce(i.k, -1) AS item_key, coalesce(s.k, -1) AS location_key
      FROM r LEFT JOIN a ON a.id = allocation_id LEFT JOIN p ON p.id = po_id LEFT JOIN i ON i.id = item_id LEFT JOIN s ON s.id = location_id)
SELECT row_number() OVER (ORDER BY {_all_rows(_DETAIL)}) AS detail_key, {_DETAIL} FROM k
"""

REFERENCE_SQL = {
    "allocation_strategy": ALLOCATION_STRATEGY_SQL,
    "allocation_schedule_status": ALLOCATION_SCHEDULE_STATUS_SQL,
    "allocation_details": ALLOCATION_DETAILS_SQL,
}
