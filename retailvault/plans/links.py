"""Document links and inter-site transfer demand derived from the order events.

* Return links: each return line names the sale line it returns; the link's natural key is
  (original order, original line, applied order, applied line, link type) and it is versioned
  over event time whenever its quantity or amount changes.
* Transfer demand: a scheduled line that ships from one node and merges at another is demand
  for a transfer between the two sites.  Demand per (brand, item, origin, destination, order
  date) is loaded as snapshot runs with a change test, keyed to both sites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailvault.functions.constants import open_end, ts_lit
from retailvault.functions.numbers import lenient_decimal
from retailvault.functions.times import date_from_id
from retailvault.operators.history import HistorySpec, join_ids, latest_by, load_snapshot
from retailvault.operators.lookups import key_map, lookup_key
from retailvault.plans.orders import RETURN_TYPE, events_table, sales_events
from retailvault.session import scratch_path
from retailvault.sources.tables import read_table, write_stage

LINK_ID = ("original_order_id", "original_line_id", "applied_order_id", "applied_line_id", "link_type")
LINK_SPEC = HistorySpec(ids=LINK_ID, tracked=("qty", "amount"), order=("event_id",), gap="1 second",
                        collapse="unchanged", key="link_key")
LINK_ROW = [*LINK_ID, "valid_from", "event_id", "qty", "amount"]
LINK_OUT = ["link_key", *LINK_ID, "qty", "amount", "valid_from", "valid_to"]


def return_link_rows(events: DataFrame) -> DataFrame:
    """One link candidate per (return snapshot, return line naming a sale line)."""
    snaps = sales_events(events).filter(F.col("document_type") == RETURN_TYPE)
    named = (snaps.select("order_id", "event_ts", F.explode("returns").alias("r"))
             .select("order_id", "event_ts", F.col("r.order_id").alias("original_order_id"),
                     F.explode(F.col("r.lines")).alias("rl"))
             .select(F.col("order_id").alias("applied_order_id"), "event_ts", "original_order_id",
                     F.col("rl.line_id").alias("original_line_id"))
             .groupBy("applied_order_id", "event_ts", "original_line_id").agg(F.max("original_order_id").alias("original_order_id")))
    lines = snaps.select("order_id", "event_ts", "event_id", F.explode("lines").alias("l")).filter(
        F.col("l.linked_line_id").isNotNull() & (F.trim(F.col("l.linked_line_id")) != ""))
    qty = F.trim(F.col("l.qty")).try_cast("int")
    rows = lines.select(
        F.col("order_id").alias("applied_order_id"), F.col("l.line_id").alias("applied_line_id"),
        F.col("l.linked_line_id").alias("original_line_id"), F.lit("RETURN").alias("link_type"),
        F.col("event_ts").alias("valid_from"), "event_ts", "event_id", qty.alias("qty"),
        (qty * lenient_decimal(F.col("l.unit_price"), 15, 2)).cast("decimal(15,4)").alias("amount"))
    joined = rows.join(named, ["applied_order_id", "event_ts", "original_line_id"], "left")
    return joined.select(*LINK_ROW)


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned return-to-sale line links; loading the same events again changes nothing."""
    rows = return_link_rows(events_table(spark, data_dir))
    work = scratch_path(spark, "document_links")
    first = write_stage(load_snapshot(None, rows, LINK_SPEC, LINK_ROW), f"{work}/v1")
    again = write_stage(load_snapshot(first, rows, LINK_SPEC, LINK_ROW), f"{work}/v2")
    return again.select(*LINK_OUT)


DEMAND_ID = ("brand", "item_id", "origin", "destination", "order_date")
DEMAND_SPEC = HistorySpec(ids=DEMAND_ID, tracked=("demand_qty",), gap="1 second", collapse="unchanged", key="demand_key")
DEMAND_ROW = [*DEMAND_ID, "valid_from", "demand_qty"]


def transfer_demand(events: DataFrame, run_ts: str) -> DataFrame:
    """Demand snapshot at ``run_ts``: per key, the quantity of lines (in each order's latest
    snapshot) that ship from one node and merge at another; a line with several schedules to one node counts once."""
    snaps = sales_events(events)
    latest = latest_by(snaps.select("order_id", "event_ts", "event_id", "brand", "order_date_text", "lines"),
                       ["order_id"], ["event_ts", "event_id"])
    lines = latest.select("order_id", "brand", date_from_id(F.col("order_date_text"), F.col("order_id")).alias("order_date"),
                          F.explode("lines").alias("l"))
    moves = lines.select("brand", "order_date", F.col("l.item_id").alias("item_id"), F.col("l.ship_node").alias("origin"),
                         F.trim(F.col("l.qty")).try_cast("int").alias("qty"), F.explode(F.array_distinct("l.schedules.merge_node")).alias("destination"))
    moves = moves.filter(
        F.col("origin").isNotNull() & F.col("destination").isNotNull() & (F.col("origin") != F.col("destination")))
    demand = moves.groupBy(*DEMAND_ID).agg(F.sum("qty").cast("long").alias("demand_qty"))
    return demand.withColumn("valid_from", ts_lit(run_ts)).select(*DEMAND_ROW)


def with_site_keys(df: DataFrame, sites: DataFrame) -> DataFrame:
    keys = key_map(sites, ["location_id"], "location_key")
    out = lookup_key(df, keys, ["origin"], ["location_id"], "location_key", out="origin_key")
    return lookup_key(out, keys, ["destination"], ["location_id"], "location_key", out="destination_key")


def close_absent(table: DataFrame, snapshot: DataFrame, run_ts: str) -> DataFrame:
    """End open demand that the newest snapshot no longer holds, one second before its run."""
    held = join_ids(table, snapshot.select(*DEMAND_ID).withColumn("_rv_held", F.lit(True)), DEMAND_ID, "left")
    gone = F.col("_rv_held").isNull() & (F.col("valid_to") == open_end())
    return held.withColumn("valid_to", F.when(gone, ts_lit(run_ts) - F.expr("INTERVAL 1 SECOND")).otherwise(F.col("valid_to"))).drop("_rv_held")


def inter_site_demand(spark: SparkSession, data_dir: str, split: str = "2022-07-01 00:00:00",
                      run_ts: str = "2023-01-01 00:00:00") -> DataFrame:
    """Two snapshot runs of transfer demand: events that arrived before ``split`` (run at ``split``),
    then all events (run at ``run_ts``); a key gets a new version only when its demand changes, and ends when there is none left."""
    events = events_table(spark, data_dir)
    work = scratch_path(spark, "inter_site_demand")
    run1 = transfer_demand(events.filter(F.col("arrived_at") < ts_lit(split)), split)
    v1 = write_stage(load_snapshot(None, run1, DEMAND_SPEC, DEMAND_ROW), f"{work}/v1")
    run2 = write_stage(transfer_demand(events, run_ts), f"{work}/run2")
    v2 = write_stage(close_absent(load_snapshot(v1, run2, DEMAND_SPEC, DEMAND_ROW), run2, run_ts), f"{work}/v2")
    out = with_site_keys(v2, read_table(spark, data_dir, "site_master"))
    return out.select("demand_key", *DEMAND_ID, "origin_key", "destination_key", "demand_qty", "valid_from", "valid_to")


# Reference results in plain SQL (DuckDB dialect) over the raw tables, used by the tests.
_TS = ("try_strptime(regexp_replace(trim(context.event_ts), 'Z$', ''), "
       "['%Y-%m-%dT%H:%M:%S.%g', '%Y-%m-%dT%H:%M:%S'])")
_OPEN = "TIMESTAMP '9999-12-31 23:59:59'"
_LINK = "original_order_id, original_line_id, applied_order_id, applied_line_id, link_type"


def _snapshots(where: str) -> str:
    return f"""h{where[0]} AS (SELECT context.event_id AS event_id, {_TS} AS event_ts, arrived_at, "order".order_id AS order_id,
        "order".document_type AS document_type, "order".brand AS brand, "order".order_date AS order_date_text,
        "order".lines AS lines, "order".returns AS returns
      FROM order_events WHERE "order".document_type IN ('0001', '0003') AND event_type <> 'DROPSHIP_UPDATE' {where[1]}),
k{where[0]} AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, event_ts ORDER BY arrived_at DESC, event_id DESC) AS rn
      FROM h{where[0]} WHERE event_ts IS NOT NULL) WHERE rn = 1)"""


DOCUMENT_LINKS_SQL = f"""
WITH {_snapshots(('', ''))},
nm AS (SELECT k.order_id AS applied_order_id, k.event_ts, rl.line_id AS original_line_id, max(r.order_id) AS original_order_id
       FROM k, unnest(k.returns) AS u(r), unnest(r.lines) AS v(rl) WHERE k.document_type = '0003' GROUP BY 1, 2, 3),
r AS (SELECT k.order_id AS applied_order_id, l.line_id AS applied_line_id, l.linked_line_id AS original_line_id, 'RETURN' AS link_type,
        k.event_ts AS valid_from, k.event_id, TRY_CAST(trim(l.qty) AS INTEGER) AS qty,
        CAST(TRY_CAST(trim(l.qty) AS INTEGER) * TRY_CAST(trim(l.unit_price) AS DECIMAL(15,2)) AS DECIMAL(15,4)) AS amount
      FROM k, unnest(k.lines) AS u(l)
      WHERE k.document_type = '0003' AND l.linked_line_id IS NOT NULL AND trim(l.linked_line_id) <> ''),
j AS (SELECT DISTINCT nm.original_order_id, r.* FROM r LEFT JOIN nm ON nm.applied_order_id = r.applied_order_id
        AND nm.event_ts = r.valid_from AND nm.original_line_id = r.original_line_id),
p AS (SELECT *, lag(struct_pack(qty, amount)) OVER (PARTITION BY {_LINK} ORDER BY valid_from, event_id) AS prev,
        row_number() OVER (PARTITION BY {_LINK} ORDER BY valid_from, event_id) AS n FROM j),
v AS (SELECT * FROM p WHERE n = 1 OR prev IS DISTINCT FROM struct_pack(qty, amount))
SELECT dense_rank() OVER (ORDER BY original_order_id NULLS FIRST, original_line_id NULLS FIRST, applied_order_id NULLS FIRST,
    applied_line_id NULLS FIRST, link_type) AS link_key, {_LINK}, qty, amount, valid_from,
  coalesce(lead(valid_from) OVER (PARTITION BY {_LINK} ORDER BY valid_from, event_id) - INTERVAL 1 SECOND, {_OPEN}) AS valid_to
FROM v
"""


def _demand(tag: str, run_ts: str) -> str:
    return f"""l{tag} AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_ts DESC, event_id DESC) AS n
      FROM k{tag}) WHERE n = 1),
d{tag} AS (SELECT brand, l.item_id AS item_id, l.ship_node AS origin, node AS destination,
      CAST(coalesce(try_strptime(order_date_text, '%Y%m%d'), try_strptime(substr(order_id, 1, 8), '%Y%m%d')) AS DATE) AS order_date,
      CAST(sum(TRY_CAST(trim(l.qty) AS INTEGER)) AS BIGINT) AS demand_qty, TIMESTAMP '{run_ts}' AS valid_from
    FROM l{tag}, unnest(l{tag}.lines) AS u(l), unnest(list_distinct(list_transform(l.schedules, lambda x: x.merge_node))) AS v(node)
    WHERE l.ship_node IS NOT NULL AND node IS NOT NULL AND l.ship_node <> node GROUP BY 1, 2, 3, 4, 5)"""


_DEMAND_ID = "brand, item_id, origin, destination, order_date"

INTER_SITE_DEMAND_SQL = f"""
WITH {_snapshots(('1', "AND arrived_at < TIMESTAMP '2022-07-01'"))}, {_demand('1', '2022-07-01 00:00:00')},
{_snapshots(('2', ''))}, {_demand('2', '2023-01-01 00:00:00')},
ch AS (SELECT d2.* FROM d2 LEFT JOIN d1 USING ({_DEMAND_ID})
       WHERE d1.valid_from IS NULL OR d1.demand_qty IS DISTINCT FROM d2.demand_qty),
v AS (SELECT * FROM d1 UNION ALL SELECT * FROM ch),
keys AS (SELECT *, row_number() OVER (ORDER BY first_seen, brand NULLS FIRST, item_id NULLS FIRST, origin NULLS FIRST,
           destination NULLS FIRST, order_date NULLS FIRST) AS demand_key
         FROM (SELECT {_DEMAND_ID}, min(valid_from) AS first_seen FROM v GROUP BY ALL)),
s AS (SELECT location_id, max(location_key) AS k FROM site_master WHERE valid_to = {_OPEN} GROUP BY 1)
SELECT keys.demand_key, v.brand, v.item_id, v.origin, v.destination, v.order_date, coalesce(so.k, -1) AS origin_key,
  coalesce(sd.k, -1) AS destination_key, v.demand_qty, v.valid_from,
  coalesce(lead(v.valid_from) OVER (PARTITION BY v.brand, v.item_id, v.origin, v.destination, v.order_date ORDER BY v.valid_from)
    - INTERVAL 1 SECOND, CASE WHEN EXISTS (SELECT 1 FROM d2 WHERE d2.brand IS NOT DISTINCT FROM v.brand AND d2.item_id IS NOT DISTINCT FROM v.item_id
      AND d2.origin = v.origin AND d2.destination = v.destination AND d2.order_date IS NOT DISTINCT FROM v.order_date)
    THEN {_OPEN} ELSE TIMESTAMP '2022-12-31 23:59:59' END) AS valid_to
FROM v JOIN keys ON keys.brand IS NOT DISTINCT FROM v.brand AND keys.item_id IS NOT DISTINCT FROM v.item_id
  AND keys.origin = v.origin AND keys.destination = v.destination AND keys.order_date IS NOT DISTINCT FROM v.order_date
LEFT JOIN s AS so ON so.location_id = v.origin LEFT JOIN s AS sd ON sd.location_id = v.destination
"""

REFERENCE_SQL = {"document_links": DOCUMENT_LINKS_SQL, "inter_site_demand": INTER_SITE_DEMAND_SQL}
