"""Later batches of order events: merging them into stored headers day by day, and keys of returned orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailvault.functions.constants import ts_lit
from retailvault.operators.history import latest_by, rebuild_versions
from retailvault.operators.keys import assign_entity_keys
from retailvault.operators.lookups import resolve_link
from retailvault.plans.orders import (HEADER_COLUMNS, HEADER_ROW, HEADER_SPEC, NOT_IN_HEADERS, events_table, header_rows, merge_header_history,
                                      sales_events, with_location)
from retailvault.session import scratch_path
from retailvault.sources.parts import greatest_key, read_parts, write_parts
from retailvault.sources.tables import read_table, write_stage


def order_day() -> Column:
    return F.substring("order_id", 1, 8)


def merge_order_days(spark: SparkSession, path: str, events: DataFrame, sites: DataFrame) -> DataFrame:
    """Merge a batch of order events into the header table at ``path``; one row for each order day that it touched.

    Headers lie in parts by order day, which every order id starts with, so an order never leaves its part.  The
    snapshots so far lie beside them in the same way: touched orders are rebuilt from all of theirs, and only the
    touched days are read and written.
    """
    headers, archive = f"{path}/headers", f"{path}/snapshots"
    batch = write_stage(sales_events(events, NOT_IN_HEADERS).filter("order_id IS NOT NULL"), scratch_path(spark, "order_batch"))
    orders = batch.select("order_id", order_day().alias("order_day")).distinct()
    days = [r.order_day for r in orders.select("order_day").distinct().collect()]  # one short text for each touched day
    before = read_parts(spark, headers, days)

    def finish(rows: DataFrame) -> DataFrame:
        return with_location(rows, sites).select(*HEADER_COLUMNS, "event_id")

    if before is None:
        merged = merge_header_history(None, header_rows(batch), finish=finish)
    else:
        seen = read_parts(spark, archive, days, all_loads=True)
        seen = batch if seen is None else seen.unionByName(batch)
        snapshots = latest_by(seen.join(orders, "order_id", "left_semi").distinct(), ["order_id", "event_ts"], ["arrived_at", "event_id"])
        merged = rebuild_versions(before, header_rows(batch), HEADER_SPEC, HEADER_ROW, archive=header_rows(snapshots), finish=finish,
                                  above=greatest_key(spark, headers))
    merged = write_stage(merged, scratch_path(spark, "merged_days"))
    if days:
        write_parts(merged, headers, order_day(), key="order_key", cluster_by=["order_id"])
        write_parts(batch, archive, order_day(), cluster_by=["order_id"])

    def versions(table: DataFrame | None, name: str) -> DataFrame:
        rows = orders.select("order_id").limit(0) if table is None else table
        return rows.groupBy("order_id").agg(F.count("*").alias(name))

    counted = orders.join(versions(before, "before"), "order_id", "left").join(versions(merged, "after"), "order_id", "left")
    return counted.groupBy("order_day").agg(
        F.count("*").alias("orders"), F.count_if(F.col("before").isNull()).alias("new_orders"),
        F.sum(F.coalesce("before", F.lit(0))).alias("versions_before"), F.sum("after").alias("versions_after"))


def order_batch_load(spark: SparkSession, data_dir: str, split: str = "2022-10-01 00:00:00") -> DataFrame:
    """What each order day gained when the events that arrived from ``split`` on were merged into the earlier ones' headers."""
    events, sites = events_table(spark, data_dir), read_table(spark, data_dir, "site_master")
    path = scratch_path(spark, "order_days")
    merge_order_days(spark, path, events.filter(F.col("arrived_at") < ts_lit(split)), sites)
    return merge_order_days(spark, path, events.filter(F.col("arrived_at") >= ts_lit(split)), sites)


def linked_order_keys(spark: SparkSession, data_dir: str, split: str = "2022-07-01 00:00:00") -> DataFrame:
    """Keys of the orders that arrived from ``split`` on, and of the orders that they return: stored ones, else of the same batch."""
    events = events_table(spark, data_dir).select(F.col("order.order_id").alias("order_id"), "arrived_at", F.col("order.returns.order_id").alias("named")) \
        .filter("order_id IS NOT NULL")
    orders = write_stage(events.groupBy("order_id").agg(F.min("arrived_at").alias("first"), F.max(F.array_max("named")).alias("linked_order_id")),
                         scratch_path(spark, "linked_orders"))
    stored = write_stage(assign_entity_keys(orders.filter(F.col("first") < ts_lit(split)).select("order_id"), ["order_id"], "order_key"),
                         scratch_path(spark, "stored_order_keys"))
    new = orders.filter(F.col("first") >= ts_lit(split)).select("order_id", "linked_order_id")
    batch = write_stage(assign_entity_keys(new, ["order_id"], "order_key", existing=stored), scratch_path(spark, "batch_order_keys"))
    return resolve_link(batch, "linked_order_id", stored, batch.select("order_id", "order_key"), "order_id", "order_key", "linked_order_key").select(
        "order_id", "order_key", "linked_order_id", "linked_order_key")


# Reference results in plain SQL (DuckDB dialect) over the raw tables, used by the tests.
def _versions(tag: str, where: str) -> str:
    """Header versions of each order: its distinct states among the snapshots picked for each event time."""
    amount = 'TRY_CAST(trim("order".totals.{}) AS DECIMAL(15,2))'
    return f"""s{tag} AS (SELECT "order".order_id AS order_id, row_number() OVER (PARTITION BY "order".order_id, ts ORDER BY arrived_at DESC, context.event_id DESC) AS n,
      struct_pack(a := "order".brand, b := "order".market, c := "order".entry_type, d := "order".document_type, e := {amount.format('gross')},
                  f := {amount.format('tax')}) AS state
    FROM (SELECT *, try_strptime(regexp_replace(trim(context.event_ts), 'Z$', ''), ['%Y-%m-%dT%H:%M:%S.%g', '%Y-%m-%dT%H:%M:%S']) AS ts FROM order_events)
    WHERE ts IS NOT NULL AND "order".document_type IN ('0001', '0003') AND event_type <> 'DROPSHIP_UPDATE' {where}),
v{tag} AS (SELECT order_id, count(DISTINCT state) AS n FROM s{tag} WHERE n = 1 GROUP BY 1)"""


ORDER_BATCH_LOAD_SQL = f"""
WITH {_versions('0', "AND arrived_at < TIMESTAMP '2022-10-01'")}, {_versions('1', "AND arrived_at >= TIMESTAMP '2022-10-01'")}, {_versions('2', '')}
SELECT substr(v1.order_id, 1, 8) AS order_day, count(*) AS orders, count(*) FILTER (v0.n IS NULL) AS new_orders,
  CAST(coalesce(sum(v0.n), 0) AS BIGINT) AS versions_before, CAST(sum(v2.n) AS BIGINT) AS versions_after
FROM v1 JOIN v2 USING (order_id) LEFT JOIN v0 USING (order_id) WHERE v1.order_id IS NOT NULL GROUP BY 1
"""

LINKED_ORDER_KEYS_SQL = """
WITH o AS (SELECT "order".order_id AS order_id, min(arrived_at) >= TIMESTAMP '2022-07-01' AS late,
             max(list_max(list_transform("order".returns, lambda r: r.order_id))) AS linked_order_id
           FROM order_events WHERE "order".order_id IS NOT NULL GROUP BY 1),
k AS (SELECT *, row_number() OVER (ORDER BY late, order_id) AS order_key FROM o)
SELECT k.order_id, k.order_key, k.linked_order_id,
  CASE WHEN k.linked_order_id IS NOT NULL THEN coalesce(l.order_key, -1) END AS linked_order_key
FROM k LEFT JOIN k AS l ON l.order_id = k.linked_order_id WHERE k.late
"""

REFERENCE_SQL = {"order_batch_load": ORDER_BATCH_LOAD_SQL, "linked_order_keys": LINKED_ORDER_KEYS_SQL}
