"""Franchise partners' store lists merged into one location dimension under prefixed ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailvault.functions.constants import open_end, ts_lit
from retailvault.functions.ids import canonical_id
from retailvault.functions.times import parse_time
from retailvault.operators.changes import detect_changes
from retailvault.operators.history import scd2_merge
from retailvault.operators.keys import assign_entity_keys
from retailvault.session import scratch_path
from retailvault.sources.tables import read_table, write_stage

TEXT = ["partner", "location_id", "location_name", "location_type", "channel", "country", "state", "open_date", "currency"]
TRACKED = ["partner", "location_name", "location_type", "channel", "country", "state", "currency", "open_date"]
OUTPUT = ["location_key", "location_id", "partner", "location_name", "location_type", "channel", "country", "state",
          "currency", "open_date", "valid_from", "valid_to"]


def partner_rows(feed: DataFrame) -> DataFrame:
    """Trimmed rows under the stored id ``partner-id``; one per id (latest open date, then greatest name)."""
    t = feed.select(*[F.trim(c).alias(c) for c in TEXT])
    opened = F.coalesce(parse_time("open_date", "MM/dd/yyyy"), parse_time("open_date", "yyyy-MM-dd")).cast("date")
    rows = t.select(
        F.concat(F.col("partner"), F.lit("-"), canonical_id("location_id", trim=False)).alias("location_id"),
        "partner", "location_name", F.upper("location_type").alias("location_type"), "channel", "country", "state",
        "currency", opened.alias("open_date"),
    ).distinct()
    pick = F.struct(F.col("open_date").isNotNull().alias("dated"), "open_date", "location_name", "partner",
                    "location_type", "channel", "country", "state", "currency")
    one = rows.groupBy("location_id").agg(F.max(pick).alias("_rv_p"))
    return one.select("location_id", *[F.col(f"_rv_p.{c}").alias(c) for c in TRACKED])


def merge_partner_locations(target: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Changed or new stores (matched on the stored prefixed id) become versions starting at their opening date."""
    start = F.coalesce(F.col("open_date").cast("timestamp_ntz"), ts_lit("1900-01-01 00:00:00"))
    staged = rows.withColumn("valid_from", start).withColumn("valid_to", open_end())
    if target is None:
        return assign_entity_keys(staged, ["location_id"], "location_key").select(*OUTPUT)
    changed = detect_changes(staged, target, ["location_id"], TRACKED, key="location_key")
    keyed = assign_entity_keys(changed.drop("location_key"), ["location_id"], "location_key",
                               existing=target.select("location_id", "location_key"))
    return scd2_merge(target, keyed.select(*OUTPUT), ["location_id"], gap="1 second")


def partner_location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the partner stores, then rerun the same files: the rerun changes nothing."""
    rows = partner_rows(read_table(spark, data_dir, "partner_stores"))
    work = scratch_path(spark, "partner_locations")
    first = write_stage(merge_partner_locations(None, rows), f"{work}/v1")
    return write_stage(merge_partner_locations(first, rows), f"{work}/v2")


# Reference results in plain SQL (DuckDB dialect) over the raw tables, used by the tests.
PARTNER_LOCATION_DIMENSION_SQL = """
WITH t AS (SELECT trim(partner) AS partner, trim(location_id) AS lid, trim(location_name) AS location_name,
             upper(trim(location_type)) AS location_type, trim(channel) AS channel, trim(country) AS country, trim(state) AS state,
             trim(currency) AS currency,
             CAST(coalesce(try_strptime(trim(open_date), '%m/%d/%Y'), try_strptime(trim(open_date), '%Y-%m-%d')) AS DATE) AS open_date
           FROM partner_stores),
r AS (SELECT DISTINCT partner || '-' || CASE WHEN regexp_full_match(lid, '[0-9]+') THEN
        CASE WHEN ltrim(lid, '0') = '' THEN '0' ELSE ltrim(lid, '0') END ELSE lid END AS location_id,
        partner, location_name, location_type, channel, country, state, currency, open_date FROM t),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY open_date DESC NULLS LAST,
        location_name DESC NULLS LAST, partner DESC NULLS LAST, location_type DESC NULLS LAST, channel DESC NULLS LAST,
        country DESC NULLS LAST, state DESC NULLS LAST, currency DESC NULLS LAST) AS rn FROM r) WHERE rn = 1)
SELECT dense_rank() OVER (ORDER BY location_id) AS location_key, location_id, partner, location_name, location_type, channel,
  country, state, currency, open_date, coalesce(CAST(open_date AS TIMESTAMP), TIMESTAMP '1900-01-01') AS valid_from,
  TIMESTAMP '9999-12-31 23:59:59' AS valid_to
FROM k
"""

REFERENCE_SQL = {"partner_location_dimension": PARTNER_LOCATION_DIMENSION_SQL}
