"""Monthly invoice loads that carry invoices of unknown orders from one load to the next."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailvault.functions.constants import ts_lit
from retailvault.plans.invoices import load_invoices
from retailvault.session import scratch_path
from retailvault.sources.tables import read_table, write_stage


ROW_SCHEMA = ("invoice_id string, invoice_no string, order_id string, invoice_type string, fulfilment_type string, status string, invoice_date date, "
              "modified_at timestamp_ntz, collected decimal(15,2), total decimal(15,2), parked_at timestamp_ntz, loaded_at timestamp_ntz, state string")


def month_starts(first: dt.datetime, last: dt.datetime) -> list[str]:
    """The first of every month after ``first``, up to the first one after ``last``."""
    year, month, out = first.year, first.month, []
    while not out or out[-1] <= last:
        year, month = year + month // 12, month % 12 + 1
        out.append(dt.datetime(year, month, 1))
    return [str(run) for run in out]


def load_month(spark: SparkSession, path: str, number: int, new: DataFrame, orders: DataFrame, run_time: str) -> None:
    """One load: take the new invoice rows and all parked ones, park those whose order is still unknown, merge the rest.

    ``orders`` has each order's ``known_from``.  A load writes the rows that it parked or loaded (by ``state``) and the
    invoice table under its own number, from those of the load before; so repeating a load gives the same tables.
    """
    batch = new.withColumns({"parked_at": F.lit(None).cast("timestamp_ntz"), "loaded_at": F.lit(None).cast("timestamp_ntz")})
    if number:
        batch = batch.unionByName(in_state(spark, path, [number - 1], "parked"))
    known = orders.filter(F.col("known_from") < ts_lit(run_time)).select("order_id", F.lit(True).alias("known"))
    found = batch.join(known, "order_id", "left").select(
        *new.columns, F.when(F.col("known"), F.col("parked_at")).otherwise(F.coalesce("parked_at", ts_lit(run_time))).alias("parked_at"),
        F.when(F.col("known"), ts_lit(run_time)).alias("loaded_at"), F.when(F.col("known"), "loaded").otherwise("parked").alias("state"))
    found.write.partitionBy("state").parquet(f"{path}/loads/{number}")
    stored = spark.read.parquet(f"{path}/invoices/{number - 1}") if number else None
    ready, so_far = (in_state(spark, path, loads, "loaded").select(new.columns) for loads in ([number], range(number + 1)))
    write_stage(load_invoices(stored, ready, archive=so_far), f"{path}/invoices/{number}")


def in_state(spark: SparkSession, path: str, loads: Iterable[int], state: str) -> DataFrame:
    """The rows that some loads parked, or those that they loaded."""
    tables = [spark.read.schema(ROW_SCHEMA).parquet(f"{path}/loads/{n}") for n in loads]
    return reduce(DataFrame.unionByName, tables).filter(F.col("state") == state).drop("state")


def parked_invoice_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invoice row that was ever parked, with the load that parked it and the one that loaded it."""
    feed = read_table(spark, data_dir, "invoice_feed")
    path = scratch_path(spark, "invoice_replay")
    events = read_table(spark, data_dir, "order_events")
    orders = write_stage(events.groupBy(F.col("order.order_id").alias("order_id")).agg(F.min("arrived_at").alias("known_from")), f"{path}/orders")
    span = feed.agg(F.min("modified_at").alias("first"), F.max("modified_at").alias("last")).first()
    if span.first is None:
        return feed.limit(0).selectExpr("invoice_id", "order_id", "modified_at", "modified_at AS parked_at", "modified_at AS loaded_at")
    last_order = orders.agg(F.max("known_from")).first()[0]
    loads = month_starts(span.first, max(span.last, last_order or span.last))
    taken = F.lit(False)
    for number, run_time in enumerate(loads):
        before = F.col("modified_at") < ts_lit(run_time)
        load_month(spark, path, number, feed.filter(before & ~taken), orders, run_time)
        taken = before
    loaded = in_state(spark, path, range(len(loads)), "loaded").filter("parked_at IS NOT NULL")
    waiting = in_state(spark, path, [len(loads) - 1], "parked")
    columns = ["invoice_id", "order_id", "modified_at", "parked_at", "loaded_at"]
    return loaded.select(columns).unionByName(waiting.select(columns)).distinct()


# Reference result in plain SQL (DuckDB dialect) over the raw tables, used by the tests.
_NEXT_MONTH = "date_trunc('month', {0}) + INTERVAL 1 MONTH"
PARKED_INVOICE_REPLAY_SQL = f"""
WITH o AS (SELECT "order".order_id AS order_id, {_NEXT_MONTH.format('min(arrived_at)')} AS known_at FROM order_events GROUP BY 1)
SELECT DISTINCT invoice_id, order_id, modified_at, {_NEXT_MONTH.format('modified_at')} AS parked_at, known_at AS loaded_at
FROM invoice_feed LEFT JOIN o USING (order_id) WHERE known_at IS NULL OR known_at > {_NEXT_MONTH.format('modified_at')}
"""

REFERENCE_SQL = {"parked_invoice_replay": PARKED_INVOICE_REPLAY_SQL}
