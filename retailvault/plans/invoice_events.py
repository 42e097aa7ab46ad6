"""Invoices that order events carry: versioned headers, their lines, and the lines' charges.

An event holds whole invoices with lines and charges.  The three tables are versioned on their own: a
payload can start a version of a line without starting one of its invoice, so lines and charges come
from all payloads.  Each table is loaded in runs; a later run rebuilds the ids that it touches from the
archive, which also sets the collected amounts right that accumulate over an invoice's versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailvault.functions.constants import ts_lit
from retailvault.functions.numbers import lenient_decimal
from retailvault.functions.times import parse_date, parse_iso_ts
from retailvault.operators.history import HistorySpec, latest_by, load_in_runs
from retailvault.operators.keys import assign_entity_keys
from retailvault.operators.lookups import lookup_key
from retailvault.plans.orders import DEFAULT_MARKET, NOT_IN_HEADERS, events_table, item_market_map, line_rows, sales_events
from retailvault.session import scratch_path
from retailvault.sources.tables import read_table

INVOICE_SPEC = HistorySpec(ids=("invoice_id",), tracked=("order_id", "invoice_type", "status", "invoice_date"), gap="1 millisecond", key="invoice_key")
INVOICE_ROW = ["invoice_id", "valid_from", *INVOICE_SPEC.tracked, "total_qty", "collected_now", "total"]
LINE_SPEC = HistorySpec(ids=("invoice_line_id",), tracked=("amount", "qty", "unit_price", "item_id", "order_line_id", "invoice_id"), gap="1 millisecond",
                        key="invoice_line_key")
LINE_ROW = ["invoice_line_id", "valid_from", *LINE_SPEC.tracked, "order_id"]
CHARGE_SPEC = HistorySpec(ids=("charge_id",), tracked=("amount",), gap="1 millisecond", key="charge_key")
CHARGE_ROW = ["charge_id", "valid_from", "amount", "invoice_line_id"]
SPLIT = "2022-07-01 00:00:00"


def runs(split: str) -> list[Column]:
    """Two loads: what arrived before ``split``, then the rest."""
    return [F.col("arrived_at") < ts_lit(split), F.col("arrived_at") >= ts_lit(split)]


def or_zero(amount: Column) -> Column:
    return F.coalesce(lenient_decimal(amount, 15, 2), F.lit(0).cast("decimal(15,2)"))


def payloads(events: DataFrame) -> DataFrame:
    """One payload for each invoice and event time, the latest to arrive."""
    given = events.select("event_id", parse_iso_ts("event_ts").alias("valid_from"), "arrived_at", "order_id", F.explode("invoices").alias("i"))
    quantity = F.aggregate("i.lines", F.lit(0).cast("long"), lambda n, x: n + F.coalesce(F.trim(x["qty"]).try_cast("int"), F.lit(0)))
    rows = given.select(
        F.col("i.invoice_id").alias("invoice_id"), "valid_from", "arrived_at", "event_id", "order_id", F.col("i.invoice_type").alias("invoice_type"),
        F.col("i.status").alias("status"), parse_date("i.invoice_date", "yyyy-MM-dd").alias("invoice_date"),
        F.coalesce(quantity, F.lit(0)).alias("total_qty"), or_zero(F.col("i.collected")).alias("collected_now"), or_zero(F.col("i.total")).alias("total"),
        F.col("i.lines").alias("lines"))
    return rows.filter("invoice_id IS NOT NULL AND valid_from IS NOT NULL")


def chosen(rows: DataFrame) -> DataFrame:
    return latest_by(rows, ["invoice_id", "valid_from"], ["arrived_at", "event_id", "status", "total", "collected_now"])


def order_keys(events: DataFrame) -> DataFrame:
    """The keys of the order header table."""
    return assign_entity_keys(sales_events(events, NOT_IN_HEADERS).select("order_id"), ["order_id"], "order_key").distinct()


def order_line_keys(events: DataFrame) -> DataFrame:
    """The keys of the order line table."""
    return assign_entity_keys(line_rows(sales_events(events, ("returns",))).select("line_id"), ["line_id"], "line_key").distinct()


def load_invoices(invoice_events: DataFrame, path: str, split: str, orders: DataFrame) -> DataFrame:
    """The invoice table with the order's key and what was collected up to each version."""
    def finish(versions: DataFrame) -> DataFrame:
        so_far = Window.partitionBy("invoice_id").orderBy("valid_from").rowsBetween(Window.unboundedPreceding, 0)
        summed = versions.withColumn("collected", F.sum("collected_now").over(so_far).cast("decimal(15,2)"))
        return lookup_key(summed, orders, ["order_id"], ["order_id"], "order_key")

    return load_in_runs(chosen(payloads(invoice_events).drop("lines")), runs(split), INVOICE_SPEC, INVOICE_ROW, path, finish)


def invoices_from_events(spark: SparkSession, data_dir: str, split: str = SPLIT) -> DataFrame:
    """Versioned invoices; a version starts when order, type, status or date change."""
    table = load_invoices(read_table(spark, data_dir, "invoice_events"), scratch_path(spark, "event_invoices"), split,
                          order_keys(events_table(spark, data_dir)))
    return table.select("invoice_key", "invoice_id", "order_id", "order_key", "invoice_type", "status", "invoice_date", "total_qty", "collected",
                        "total", "valid_from", "valid_to")


def invoice_line_rows(invoice_events: DataFrame) -> DataFrame:
    """One candidate for each line and event time, from every chosen payload."""
    lines = chosen(payloads(invoice_events)).select("invoice_id", "valid_from", "arrived_at", "order_id", F.explode("lines").alias("l"))
    rows = lines.select(
        F.col("l.invoice_line_id").alias("invoice_line_id"), "valid_from", lenient_decimal(F.col("l.amount"), 15, 2).alias("amount"),
        F.trim("l.qty").try_cast("int").alias("qty"), lenient_decimal(F.col("l.unit_price"), 15, 2).alias("unit_price"),
        F.col("l.item_id").alias("item_id"), F.col("l.order_line_id").alias("order_line_id"), "invoice_id", "order_id", "arrived_at",
        F.col("l.charges").alias("charges"))
    return rows.filter("invoice_line_id IS NOT NULL")


def load_invoice_lines(invoice_events: DataFrame, path: str, split: str, finish=None) -> DataFrame:
    rows = latest_by(invoice_line_rows(invoice_events).drop("charges"), ["invoice_line_id", "valid_from"], LINE_SPEC.tracked)
    return load_in_runs(rows, runs(split), LINE_SPEC, LINE_ROW, path, finish)


def order_markets(events: DataFrame) -> DataFrame:
    """The market of each order's latest event."""
    latest = events.groupBy(F.col("order.order_id").alias("order_id")).agg(
        F.max(F.struct(parse_iso_ts("context.event_ts"), "arrived_at", "context.event_id", F.col("order.market").alias("market"))).alias("last"))
    return latest.select("order_id", "last.market").filter("order_id IS NOT NULL")


def invoice_lines_from_events(spark: SparkSession, data_dir: str, split: str = SPLIT) -> DataFrame:
    """Versioned invoice lines with the keys of their invoice, order line and item."""
    given, events, path = read_table(spark, data_dir, "invoice_events"), events_table(spark, data_dir), scratch_path(spark, "event_invoice_lines")
    invoices = load_invoices(given, f"{path}/invoices", split, order_keys(events)).select("invoice_id", "invoice_key").distinct()
    order_lines, markets, items = order_line_keys(events), order_markets(events), item_market_map(read_table(spark, data_dir, "item_master"))

    def finish(lines: DataFrame) -> DataFrame:
        keyed = lookup_key(lines, invoices, ["invoice_id"], ["invoice_id"], "invoice_key")
        keyed = lookup_key(keyed, order_lines, ["order_line_id"], ["line_id"], "line_key", out="order_line_key")
        keyed = keyed.join(markets, "order_id", "left").withColumn("market", F.coalesce("market", F.lit(DEFAULT_MARKET)))
        return lookup_key(keyed, items, ["item_id", "market"], ["item_id", "market"], "item_key")

    return load_invoice_lines(given, f"{path}/lines", split, finish).select(
        "invoice_line_key", "invoice_line_id", "invoice_id", "invoice_key", "order_line_id", "order_line_key", "item_id", "item_key", "qty",
        "unit_price", "amount", "valid_from", "valid_to")


def invoice_charges_from_events(spark: SparkSession, data_dir: str, split: str = SPLIT) -> DataFrame:
    """Versioned charges, each named after its line, name and category; a charge that a later payload lacks stays open."""
    given, path = read_table(spark, data_dir, "invoice_events"), scratch_path(spark, "event_invoice_charges")
    lines = load_invoice_lines(given, f"{path}/lines", split).select("invoice_line_id", "invoice_line_key").distinct()
    charges = invoice_line_rows(given).select("invoice_line_id", "valid_from", "arrived_at", F.explode("charges").alias("c"))
    name = F.concat(F.trim("invoice_line_id"), F.lit("-"), F.trim("c.name"), F.lit("-"), F.trim("c.category"))
    rows = charges.select(name.alias("charge_id"), "valid_from", lenient_decimal(F.col("c.amount"), 15, 2).alias("amount"), "invoice_line_id", "arrived_at")
    rows = latest_by(rows.filter("charge_id IS NOT NULL"), ["charge_id", "valid_from"], ["amount"])
    table = load_in_runs(rows, runs(split), CHARGE_SPEC, CHARGE_ROW, f"{path}/charges",
                         lambda versions: lookup_key(versions, lines, ["invoice_line_id"], ["invoice_line_id"], "invoice_line_key"))
    return table.select("charge_key", "charge_id", "invoice_line_key", "amount", "valid_from", "valid_to")


# Reference results in plain SQL (DuckDB dialect) over the raw tables, used by the tests.
_OPEN = "TIMESTAMP '9999-12-31 23:59:59'"
_TS = "try_strptime(regexp_replace(trim({0}), 'Z$', ''), ['%Y-%m-%dT%H:%M:%S.%g', '%Y-%m-%dT%H:%M:%S'])"
_DEC = "TRY_CAST(trim({}) AS DECIMAL(15,2))"


def _history(rows: str, ids: str, tracked: str, key: str) -> str:
    """Versions ``v`` of ``rows`` with one row for each id and start, numbered by the run that first held the id."""
    return f"""l AS (SELECT *, lag(struct_pack({tracked})) OVER (PARTITION BY {ids} ORDER BY valid_from) AS prev,
        row_number() OVER (PARTITION BY {ids} ORDER BY valid_from) AS n FROM {rows}),
c AS (SELECT *, coalesce(lead(valid_from) OVER (PARTITION BY {ids} ORDER BY valid_from) - INTERVAL 1 MILLISECOND, {_OPEN}) AS valid_to
      FROM l WHERE n = 1 OR prev IS DISTINCT FROM struct_pack({tracked})),
{key}s AS (SELECT {ids}, row_number() OVER (ORDER BY min(arrived_at) >= TIMESTAMP '2022-07-01', {ids}) AS {key} FROM {rows} GROUP BY {ids}),
v AS (SELECT * FROM c JOIN {key}s USING ({ids}))"""


_PAYLOADS = f"""p AS (SELECT i.invoice_id AS invoice_id, {_TS.format('event_ts')} AS valid_from, arrived_at, event_id, order_id, i.invoice_type AS invoice_type,
    i.status AS status, CAST(try_strptime(i.invoice_date, '%Y-%m-%d') AS DATE) AS invoice_date, i.lines AS lines,
    coalesce({_DEC.format('i.collected')}, 0) AS collected_now, coalesce({_DEC.format('i.total')}, 0) AS total
  FROM invoice_events, unnest(invoices) AS u(i)),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id, valid_from ORDER BY arrived_at DESC, event_id DESC, status DESC NULLS LAST,
        total DESC, collected_now DESC) AS pn FROM p WHERE invoice_id IS NOT NULL AND valid_from IS NOT NULL) WHERE pn = 1)"""
_SALES = f"""s AS (SELECT * FROM (SELECT "order" AS o, row_number() OVER (PARTITION BY "order".order_id, {_TS.format('context.event_ts')}
        ORDER BY arrived_at DESC, context.event_id DESC) AS sn FROM order_events WHERE {_TS.format('context.event_ts')} IS NOT NULL
        AND "order".document_type IN ('0001', '0003') AND event_type <> 'DROPSHIP_UPDATE') WHERE sn = 1)"""
_KEYED_INVOICES = ("invoice_keys AS (SELECT invoice_id, row_number() OVER (ORDER BY min(arrived_at) >= TIMESTAMP '2022-07-01', invoice_id) AS invoice_key "
                   "FROM k GROUP BY 1)")
_LINES = f"""r AS (SELECT l.invoice_line_id AS invoice_line_id, valid_from, {_DEC.format('l.amount')} AS amount, TRY_CAST(trim(l.qty) AS INTEGER) AS qty,
    {_DEC.format('l.unit_price')} AS unit_price, l.item_id AS item_id, l.order_line_id AS order_line_id, invoice_id, order_id, arrived_at, l.charges AS charges
  FROM k, unnest(k.lines) AS u(l) WHERE l.invoice_line_id IS NOT NULL),
lines AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY invoice_line_id, valid_from ORDER BY amount DESC NULLS LAST, qty DESC NULLS LAST,
    unit_price DESC NULLS LAST, item_id DESC NULLS LAST, order_line_id DESC NULLS LAST, invoice_id DESC) AS ln FROM r) WHERE ln = 1)"""

INVOICES_FROM_EVENTS_SQL = f"""
WITH {_PAYLOADS}, {_SALES}, {_history('k', 'invoice_id', 'order_id, invoice_type, status, invoice_date', 'invoice_key')},
o AS (SELECT o.order_id AS order_id, row_number() OVER (ORDER BY o.order_id NULLS FIRST) AS order_key FROM s GROUP BY 1)
SELECT invoice_key, invoice_id, v.order_id, coalesce(o.order_key, -1) AS order_key, invoice_type, status, invoice_date,
  coalesce(list_sum(list_transform(lines, lambda x: coalesce(TRY_CAST(trim(x.qty) AS INTEGER), 0))), 0) AS total_qty,
  sum(collected_now) OVER (PARTITION BY invoice_id ORDER BY valid_from) AS collected, total, valid_from, valid_to
FROM v LEFT JOIN o ON o.order_id = v.order_id
"""

INVOICE_LINES_FROM_EVENTS_SQL = f"""
WITH {_PAYLOADS}, {_SALES}, {_KEYED_INVOICES}, {_LINES},
{_history('lines', 'invoice_line_id', 'amount, qty, unit_price, item_id, order_line_id, invoice_id', 'invoice_line_key')},
ol AS (SELECT l.line_id AS line_id, row_number() OVER (ORDER BY l.line_id NULLS FIRST) AS order_line_key FROM s, unnest(s.o.lines) AS u(l) GROUP BY 1),
m AS (SELECT "order".order_id AS order_id, arg_max_null("order".market, ({_TS.format('context.event_ts')}, arrived_at, context.event_id)) AS market
      FROM order_events GROUP BY 1),
i AS (SELECT item_id, market, max(item_key) AS item_key FROM item_master WHERE valid_to = {_OPEN} GROUP BY 1, 2)
SELECT invoice_line_key, invoice_line_id, v.invoice_id, invoice_key, v.order_line_id, coalesce(order_line_key, -1) AS order_line_key, v.item_id,
  coalesce(item_key, -1) AS item_key, qty, unit_price, amount, valid_from, valid_to
FROM v JOIN invoice_keys ON invoice_keys.invoice_id = v.invoice_id LEFT JOIN ol ON ol.line_id = v.order_line_id
LEFT JOIN m ON m.order_id = v.order_id LEFT JOIN i ON i.item_id = v.item_id AND i.market = coalesce(m.market, 'USA')
"""

INVOICE_CHARGES_FROM_EVENTS_SQL = f"""
WITH {_PAYLOADS}, {_LINES},
lk AS (SELECT invoice_line_id, row_number() OVER (ORDER BY min(arrived_at) >= TIMESTAMP '2022-07-01', invoice_line_id) AS invoice_line_key FROM lines GROUP BY 1),
ch AS (SELECT trim(invoice_line_id, ' ') || '-' || trim(c.name, ' ') || '-' || trim(c.category, ' ') AS charge_id, valid_from, arrived_at, invoice_line_id,
         {_DEC.format('c.amount')} AS amount FROM r, unnest(r.charges) AS u(c)),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY charge_id, valid_from ORDER BY amount DESC NULLS LAST, arrived_at DESC) AS cn
         FROM ch WHERE charge_id IS NOT NULL) WHERE cn = 1),
{_history('best', 'charge_id', 'amount', 'charge_key')}
SELECT charge_key, charge_id, invoice_line_key, amount, valid_from, valid_to FROM v JOIN lk USING (invoice_line_id)
"""

REFERENCE_SQL = {
    "invoices_from_events": INVOICES_FROM_EVENTS_SQL,
    "invoice_lines_from_events": INVOICE_LINES_FROM_EVENTS_SQL,
    "invoice_charges_from_events": INVOICE_CHARGES_FROM_EVENTS_SQL,
}
