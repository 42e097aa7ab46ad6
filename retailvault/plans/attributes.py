"""Name/value site attributes and item-site inventory groups, versioned; plus a wide current view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailvault.functions.times import parse_time
from retailvault.operators.history import close_intervals
from retailvault.operators.keys import assign_entity_keys
from retailvault.operators.lookups import key_map, lookup_key
from retailvault.session import scratch_path
from retailvault.sources.tables import read_table, write_stage

ATTR_ID = ["site", "brand", "item", "name"]

# Attribute names of the wide view and their columns, in order.
WIDE_COLUMNS = {
    "climate_zone": "CLIMATE_ZONE",
    "pickup_enabled": "PICKUP_ENABLED",
    "square_feet": "SQUARE_FEET",
    "remodel_year": "REMODEL_YEAR",
    "display_tier": "Display Tier",
    "floor_set": "FLOOR_SET",
}


def attribute_rows(feed: DataFrame) -> DataFrame:
    """One row per (id, start) with the trimmed value; the greatest value wins at equal starts."""
    rows = feed.distinct().select(*ATTR_ID, F.trim("value").alias("value"),
                                  parse_time("updated", "yyyyMMddHHmmss").alias("valid_from"))
    return rows.groupBy(*ATTR_ID, "valid_from").agg(F.max("value").alias("value"))


def attribute_versions(rows: DataFrame, key: str) -> DataFrame:
    versions = close_intervals(rows, ATTR_ID, "valid_from", "valid_to", gap="1 second")
    return assign_entity_keys(versions, ATTR_ID, key)


def site_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_table(spark, data_dir, "site_attributes").filter(F.col("kind") == "ATTRIBUTE")
    history = attribute_versions(attribute_rows(feed), "attribute_key")
    history = lookup_key(history, key_map(read_table(spark, data_dir, "site_master"), ["location_id"], "location_key"),
                         ["site"], ["location_id"], "location_key", out="site_key")
    grain = F.when(F.col("item").isNull(), F.lit("SITE")).otherwise(F.lit("ITEM_SITE"))
    out = history.select("attribute_key", "site", "site_key", "brand", "item", grain.alias("grain"), "name", "value",
                         "valid_from", "valid_to")
    return write_stage(out, scratch_path(spark, "site_attribute"))


def item_site_group_history(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_table(spark, data_dir, "site_attributes").filter((F.col("kind") == "GROUP") & F.col("item").isNotNull())
    history = attribute_versions(attribute_rows(feed), "group_key")
    out = history.select("group_key", "site", "brand", "item", "name", "value", "valid_from", "valid_to")
    return write_stage(out, scratch_path(spark, "item_site_group"))


def site_attribute_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (site, brand) with site-grain attributes; one column per listed attribute name.

    The names are fixed, so the pivot is one conditional aggregate with no discovery pass.
    """
    feed = read_table(spark, data_dir, "site_attributes").filter((F.col("kind") == "ATTRIBUTE") & F.col("item").isNull())
    current = feed.groupBy("site", "brand", "name").agg(
        F.max(F.struct("updated", F.trim("value").alias("v"))).alias("_rv_c"))
    return current.groupBy("site", "brand").agg(
        *[F.max(F.when(F.col("name") == name, F.col("_rv_c.v"))).alias(col) for col, name in WIDE_COLUMNS.items()])


# Reference results in plain SQL (DuckDB dialect) over the raw tables, used by the tests.
_OPEN = "TIMESTAMP '9999-12-31 23:59:59'"


def _history_sql(kind_filter: str, key: str, extra: str) -> str:
    return f"""
WITH r AS (SELECT site, brand, item, name, try_strptime(trim(updated), '%Y%m%d%H%M%S') AS valid_from, max(trim(value)) AS value
           FROM (SELECT DISTINCT * FROM site_attributes) WHERE {kind_filter} GROUP BY 1, 2, 3, 4, 5),
s AS (SELECT location_id, max(location_key) AS k FROM site_master WHERE valid_to = {_OPEN} GROUP BY 1)
SELECT dense_rank() OVER (ORDER BY r.site NULLS FIRST, brand NULLS FIRST, item NULLS FIRST, name NULLS FIRST) AS {key},
  r.site, {extra} brand, item, {"CASE WHEN item IS NULL THEN 'SITE' ELSE 'ITEM_SITE' END AS grain," if key == 'attribute_key' else ''}
  name, value, valid_from,
  coalesce(lead(valid_from) OVER (PARTITION BY r.site, brand, item, name ORDER BY valid_from) - INTERVAL 1 SECOND, {_OPEN}) AS valid_to
FROM r LEFT JOIN s ON s.location_id = r.site
"""


SITE_ATTRIBUTE_HISTORY_SQL = _history_sql("kind = 'ATTRIBUTE'", "attribute_key", "coalesce(s.k, -1) AS site_key,")
ITEM_SITE_GROUP_HISTORY_SQL = _history_sql("kind = 'GROUP' AND item IS NOT NULL", "group_key", "")

SITE_ATTRIBUTE_WIDE_SQL = f"""
WITH c AS (SELECT site, brand, name, v FROM (SELECT site, brand, name, trim(value) AS v, row_number() OVER (
             PARTITION BY site, brand, name ORDER BY updated DESC, trim(value) DESC NULLS LAST) AS rn
           FROM site_attributes WHERE kind = 'ATTRIBUTE' AND item IS NULL) WHERE rn = 1)
SELECT site, brand, {', '.join(f"max(v) FILTER (WHERE name = '{n}') AS {c}" for c, n in WIDE_COLUMNS.items())}
FROM c GROUP BY 1, 2
"""

REFERENCE_SQL = {
    "site_attribute_history": SITE_ATTRIBUTE_HISTORY_SQL,
    "item_site_group_history": ITEM_SITE_GROUP_HISTORY_SQL,
    "site_attribute_wide": SITE_ATTRIBUTE_WIDE_SQL,
}
