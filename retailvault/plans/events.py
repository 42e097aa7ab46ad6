"""Shared views of the nested order-event log.

Each ``order_events`` row is a full snapshot of one order at an event.  These
helpers flatten the fields the loads use, with the event time parsed from its ISO
text, and pick per line the latest event that carries it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailvault.functions.times import parse_iso_ts


def event_header(events: DataFrame, unused: tuple[str, ...] = ()) -> DataFrame:
    """One row per event row with the header fields flattened and the event time parsed.

    The nested fields of the order named in ``unused`` are left out, and ``events`` need not have them.
    """
    return events.select(
        F.col("context.event_id").alias("event_id"),
        parse_iso_ts(F.col("context.event_ts")).alias("event_ts"),
        "event_type",
        "arrived_at",
        "arrival_hour",
        F.col("order.order_id").alias("order_id"),
        F.col("order.document_type").alias("document_type"),
        F.col("order.order_date").alias("order_date_text"),
        F.col("order.brand").alias("brand"),
        F.col("order.entry_type").alias("entry_type"),
        F.col("order.market").alias("market"),
        F.col("order.totals").alias("totals"),
        *[F.col(f"order.{c}").alias(c) for c in ("bill_to", "lines", "returns") if c not in unused],
    )


def event_lines(events: DataFrame) -> DataFrame:
    """One row per (event row, line element); events without lines give no rows.  Callers that
    pick the latest event per line are unaffected by repeated event rows."""
    head = event_header(events)
    return head.select(
        "event_id", "event_ts", "event_type", "arrived_at", "order_id", "document_type", "brand", "market",
        F.explode("lines").alias("line"),
    )


def latest_line_event(events: DataFrame) -> DataFrame:
    """Per line id, fields of the latest event carrying it (greatest event time, then event id)."""
    lines = event_lines(events)
    latest = lines.groupBy(F.col("line.line_id").alias("line_id")).agg(
        F.max(F.struct("event_ts", "event_id", F.col("line.ship_node").alias("ship_node"), "brand", "order_id")).alias("_rv_l")
    )
    return latest.select("line_id", "_rv_l.ship_node", "_rv_l.brand", "_rv_l.order_id")
