"""Versioned dimensions (items, sites): current views, as-of views, preferred rows and id forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailvault.functions.constants import UNKNOWN_KEY, ts_lit
from retailvault.functions.ids import canonical_id, pad_id
from retailvault.functions.text import strip
from retailvault.operators.history import close_intervals, current_rows, keep_top_ties, latest_by, valid_at
from retailvault.operators.lookups import key_map, lookup_key
from retailvault.sources.tables import read_table

ITEM_COLUMNS = ["item_key", "item_id", "market", "delete_flag", "valid_from", "valid_to"]


def dimension_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open item versions, each with the number of open rows of its key (more than one is a defect)."""
    items = current_rows(read_table(spark, data_dir, "item_master"))
    w = Window.partitionBy("item_key")
    return items.select(*ITEM_COLUMNS, F.count(F.lit(1)).over(w).alias("open_rows"))


def dimension_as_of(spark: SparkSession, data_dir: str, at: str = "2021-06-01 00:00:00") -> DataFrame:
    """Item versions valid at ``at`` (both ends inclusive); overlapping versions all appear."""
    return valid_at(read_table(spark, data_dir, "item_master"), ts_lit(at)).select(*ITEM_COLUMNS)


def preferred_item_rows(items: DataFrame) -> DataFrame:
    """One row per item id: not deleted first (NULL is not deleted), then latest start, then greatest key."""
    pick = F.struct((~F.col("delete_flag").eqNullSafe("Y")).alias("live"), "valid_from", "item_key")
    return items.groupBy("item_id").agg(F.max(pick).alias("_rv_p")).select("item_id", F.col("_rv_p.item_key").alias("item_key"))


def preferred_dimension_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock item ids (canonical form) looked up in the preferred item rows."""
    stock_ids = read_table(spark, data_dir, "stock_feed").select(canonical_id("item_id").alias("item_id")).distinct()
    preferred = preferred_item_rows(read_table(spark, data_dir, "item_master"))
    return lookup_key(stock_ids, preferred, ["item_id"], ["item_id"], "item_key")


def interval_closing(spark: SparkSession, data_dir: str, gap: str = "1 second") -> DataFrame:
    """Site versions re-closed at the next start minus ``gap``; the last stays open."""
    rows = read_table(spark, data_dir, "site_master").select("location_key", "valid_from").distinct()
    return close_intervals(rows, ["location_key"], "valid_from", "new_valid_to", gap=gap)


def site_key_lookup_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """A forecast site id tried as a store and as a warehouse; both keys and the derived type."""
    sites = read_table(spark, data_dir, "forecast_feed").select("site").distinct()
    dim = read_table(spark, data_dir, "site_master")
    stores = key_map(dim, ["location_id"], "location_key", where=F.col("location_type") == "STORE")
    warehouses = key_map(dim, ["location_id"], "location_key", where=F.col("location_type").isin("WAREHOUSE", "DC"))
    out = lookup_key(sites, stores, ["site"], ["location_id"], "location_key", out="store_key")
    out = lookup_key(out, warehouses, ["site"], ["location_id"], "location_key", out="warehouse_key")
    site_type = (F.when(F.col("store_key") != UNKNOWN_KEY, F.lit("STORE"))
                 .when(F.col("warehouse_key") != UNKNOWN_KEY, F.lit("WAREHOUSE")).otherwise(F.lit("UNKNOWN")))
    return out.withColumn("site_type", site_type)


def id_forms(raw):
    canon = canonical_id(raw)
    return [
        strip(raw).alias("trimmed"),
        canon.alias("canonical"),
        pad_id(canon, 4, trim=False).alias("padded"),
        F.when(canon.rlike(r"^[0-9]+$"), canon.try_cast("bigint")).alias("numeric"),
    ]


def id_canonicalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed, canonical, padded and numeric forms of the item ids of the stock and forecast feeds."""
    raw = (read_table(spark, data_dir, "stock_feed").select(F.col("item_id").alias("raw"))
           .unionByName(read_table(spark, data_dir, "forecast_feed").select(F.col("item").alias("raw")))
           .filter(F.col("raw").isNotNull()).distinct())
    return raw.select("raw", *id_forms(F.col("raw")))


MEASURES = ["sales_units", "sales_value", "receipts_units", "on_order_units", "eop_units", "markdown_value"]


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest forecast row per key two ways: one row (ties broken by the measures), or all tied rows."""
    feed = read_table(spark, data_dir, "forecast_feed").withColumn("item", F.trim("item"))
    key = ["brand", "item", "site", "week"]
    cols = ["brand", "item", "site", "week", "updated", "sales_units"]
    top = latest_by(feed, key, ["updated", *MEASURES])
    ties = keep_top_ties(feed, key, [F.col("updated").desc()])
    return (top.select(F.lit("top").alias("mode"), *cols)
            .unionByName(ties.select(F.lit("ties").alias("mode"), *cols)))


def latest_snapshot_rows(df: DataFrame, col: str) -> DataFrame:
    """All rows of the newest load: a semi join to the one-row maximum (broadcast, one row)."""
    newest = df.agg(F.max(col).alias(col))
    return df.join(F.broadcast(newest), col, "left_semi")


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    rates = read_table(spark, data_dir, "rate_quotes")
    return latest_snapshot_rows(rates, "file_date").select(*rates.columns)


# Reference results in plain SQL (DuckDB dialect) over the raw tables, used by the tests.
_OPEN = "TIMESTAMP '9999-12-31 23:59:59'"
_CANON = ("CASE WHEN regexp_full_match(trim({0}), '[0-9]+') THEN CASE WHEN ltrim(trim({0}), '0') = '' THEN '0' "
          "ELSE ltrim(trim({0}), '0') END ELSE trim({0}) END")

DIMENSION_CURRENT_ROWS_SQL = f"""
SELECT item_key, item_id, market, delete_flag, valid_from, valid_to, count(*) OVER (PARTITION BY item_key) AS open_rows
FROM item_master WHERE valid_to = {_OPEN}
"""

DIMENSION_AS_OF_SQL = """
SELECT item_key, item_id, market, delete_flag, valid_from, valid_to FROM item_master
WHERE valid_from <= TIMESTAMP '2021-06-01' AND TIMESTAMP '2021-06-01' <= valid_to
"""

PREFERRED_DIMENSION_LOOKUP_SQL = f"""
WITH p AS (SELECT item_id, arg_max(item_key, (delete_flag IS DISTINCT FROM 'Y', valid_from, item_key)) AS item_key FROM item_master GROUP BY 1),
s AS (SELECT DISTINCT {_CANON.format('item_id')} AS item_id FROM stock_feed)
SELECT s.item_id, coalesce(p.item_key, -1) AS item_key FROM s LEFT JOIN p USING (item_id)
"""

INTERVAL_CLOSING_SQL = f"""
SELECT location_key, valid_from,
  coalesce(lead(valid_from) OVER (PARTITION BY location_key ORDER BY valid_from) - INTERVAL 1 SECOND, {_OPEN}) AS new_valid_to
FROM (SELECT DISTINCT location_key, valid_from FROM site_master)
"""

SITE_KEY_LOOKUP_ALTERNATIVES_SQL = f"""
WITH s AS (SELECT DISTINCT site FROM forecast_feed),
st AS (SELECT location_id, max(location_key) AS k FROM site_master WHERE valid_to = {_OPEN} AND location_type = 'STORE' GROUP BY 1),
wh AS (SELECT location_id, max(location_key) AS k FROM site_master WHERE valid_to = {_OPEN} AND location_type IN ('WAREHOUSE', 'DC') GROUP BY 1)
SELECT s.site, coalesce(st.k, -1) AS store_key, coalesce(wh.k, -1) AS warehouse_key,
  CASE WHEN st.k IS NOT NULL THEN 'STORE' WHEN wh.k IS NOT NULL THEN 'WAREHOUSE' ELSE 'UNKNOWN' END AS site_type
FROM s LEFT JOIN st ON st.location_id = s.site LEFT JOIN wh ON wh.location_id = s.site
"""

ID_CANONICALISATION_SQL = f"""
WITH r AS (SELECT item_id AS raw FROM stock_feed UNION SELECT item AS raw FROM forecast_feed),
c AS (SELECT raw, trim(raw) AS trimmed, {_CANON.format('raw')} AS canonical FROM r WHERE raw IS NOT NULL)
SELECT raw, trimmed, canonical, CASE WHEN length(canonical) >= 4 THEN canonical ELSE lpad(canonical, 4, '0') END AS padded,
  CASE WHEN regexp_full_match(canonical, '[0-9]+') THEN TRY_CAST(canonical AS BIGINT) END AS numeric
FROM c
"""

LATEST_PER_KEY_SQL = """
WITH f AS (SELECT brand, trim(item) AS item, site, week, updated, sales_units, sales_value, receipts_units, on_order_units,
             eop_units, markdown_value FROM forecast_feed)
SELECT 'top' AS mode, brand, item, site, week, updated, sales_units FROM (
  SELECT *, row_number() OVER (PARTITION BY brand, item, site, week ORDER BY updated DESC, sales_units DESC, sales_value DESC,
    receipts_units DESC, on_order_units DESC, eop_units DESC, markdown_value DESC) AS rn FROM f) WHERE rn = 1
UNION ALL
SELECT 'ties', brand, item, site, week, updated, sales_units FROM (
  SELECT *, max(updated) OVER (PARTITION BY brand, item, site, week) AS m FROM f) WHERE updated = m
"""

LATEST_SNAPSHOT_SQL = "SELECT * FROM rate_quotes WHERE file_date = (SELECT max(file_date) FROM rate_quotes)"

REFERENCE_SQL = {
    "dimension_current_rows": DIMENSION_CURRENT_ROWS_SQL,
    "dimension_as_of": DIMENSION_AS_OF_SQL,
    "preferred_dimension_lookup": PREFERRED_DIMENSION_LOOKUP_SQL,
    "interval_closing": INTERVAL_CLOSING_SQL,
    "site_key_lookup_alternatives": SITE_KEY_LOOKUP_ALTERNATIVES_SQL,
    "id_canonicalisation": ID_CANONICALISATION_SQL,
    "latest_per_key": LATEST_PER_KEY_SQL,
    "latest_snapshot": LATEST_SNAPSHOT_SQL,
}
