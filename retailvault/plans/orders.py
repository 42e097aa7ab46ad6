"""Online order events to versioned order headers, lines and line charges, plus event views.

Every event is a full snapshot of an order, so a header or line version starts at
the earliest event of each distinct tracked state ("first state" collapse): the
earliest time per state is an associative minimum, so merging new or late events
into stored versions gives the same table as rebuilding from all events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailvault.functions.constants import open_end, ts_lit
from retailvault.functions.numbers import lenient_decimal
from retailvault.functions.text import blank_to_null, first_non_blank
from retailvault.functions.times import date_from_id, hour_key, parse_iso_ts
from retailvault.operators.history import HistorySpec, build_history, latest_by, rebuild_versions
from retailvault.operators.keys import assign_entity_keys
from retailvault.operators.lookups import key_map, lookup_key
from retailvault.plans.events import event_header
from retailvault.session import scratch_path
from retailvault.sources.tables import append_partitioned, read_table, write_stage

SALE_TYPES = ["0001", "0003"]
RETURN_TYPE = "0003"
DEFAULT_MARKET = "USA"
CHARGE_NAMES = ["SHIPPING", "DISCOUNT", "GIFT_WRAP", "MERCH", "TAX_ADJ"]

HEADER_TRACKED = ("brand", "market", "entry_type", "document_type", "gross", "tax")
HEADER_SPEC = HistorySpec(ids=("order_id",), tracked=HEADER_TRACKED, order=("event_id",), gap="1 millisecond",
                          collapse="first_state", key="order_key")
NOT_IN_HEADERS = ("bill_to", "lines", "returns")
HEADER_ROW = ["order_id", "valid_from", "event_id", "order_date", *HEADER_TRACKED]
HEADER_COLUMNS = ["order_key", "order_id", "order_date", "brand", "market", "entry_type", "document_type",
                  "location_key", "gross", "tax", "valid_from", "valid_to"]

LINE_TRACKED = ("item_id", "qty", "unit_price", "carrier_service", "ship_node", "shipping_charge", "discount_charge")
LINE_SPEC = HistorySpec(ids=("line_id",), tracked=LINE_TRACKED, order=("event_id",), gap="1 millisecond",
                        collapse="first_state", key="line_key")
LINE_ROW = ["line_id", "valid_from", "event_id", "order_id", "market", "linked_line_id", *LINE_TRACKED]
LINE_COLUMNS = ["line_key", "line_id", "order_id", "item_id", "item_key", "qty", "unit_price", "carrier_service",
                "ship_node", "linked_line_id", "shipping_charge", "discount_charge", "valid_from", "valid_to"]


def events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_events")


def sales_events(events: DataFrame, unused: tuple[str, ...] = ()) -> DataFrame:
    """Sales and return snapshots, one per (order, event time): drop-ship updates and other
    document types are skipped; the latest arrival (then event id) wins, so re-delivered copies
    collapse in partial aggregates.  Columns named in ``unused`` are neither read nor shuffled."""
    head = event_header(events, unused)
    head = head.filter(F.col("document_type").isin(SALE_TYPES) & (F.col("event_type") != "DROPSHIP_UPDATE")
                       & F.col("event_ts").isNotNull())
    return latest_by(head, ["order_id", "event_ts"], ["arrived_at", "event_id"])


def header_rows(events: DataFrame) -> DataFrame:
    """One header candidate per sales snapshot, with typed amounts (gross negated on returns)."""
    gross = lenient_decimal(F.col("totals.gross"), 15, 2)
    return events.select(
        "order_id", F.col("event_ts").alias("valid_from"), "event_id",
        date_from_id(F.col("order_date_text"), F.col("order_id")).alias("order_date"),
        "brand", "market", "entry_type", "document_type",
        F.when(F.col("document_type") == RETURN_TYPE, -gross).otherwise(gross).alias("gross"),
        lenient_decimal(F.col("totals.tax"), 15, 2).alias("tax"),
    )


def site_location_map(sites: DataFrame) -> DataFrame:
    """Current site key per (brand, location type)."""
    return key_map(sites, ["brand", "location_type"], "location_key")


def with_location(headers: DataFrame, sites: DataFrame) -> DataFrame:
    """Location of an order: the brand's care centre for call-centre orders, else its internet site."""
    kind = F.when(F.col("entry_type") == "CALL_CENTER", F.lit("CARE_CENTER")).otherwise(F.lit("INTERNET"))
    return lookup_key(headers.withColumn("_rv_kind", kind), site_location_map(sites), ["brand", "_rv_kind"],
                      ["brand", "location_type"], "location_key").drop("_rv_kind")


def merge_header_history(target: DataFrame | None, rows: DataFrame, finish=None) -> DataFrame:
    """Merge header candidates into stored header versions (or start the table); ``finish`` looks up keys."""
    if target is None:
        versions = assign_entity_keys(build_history(rows, HEADER_SPEC), ["order_id"], "order_key")
        return finish(versions) if finish else versions
    return rebuild_versions(target, rows, HEADER_SPEC, HEADER_ROW, finish=finish)


def load_order_headers(target: DataFrame | None, events: DataFrame, sites: DataFrame) -> DataFrame:
    """The stored header table after a batch of events: HEADER_COLUMNS and the event that made each version."""
    merged = merge_header_history(target, header_rows(sales_events(events, NOT_IN_HEADERS)), finish=lambda rows: with_location(rows, sites))
    return merged.select(*HEADER_COLUMNS, "event_id")


def order_header_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned order headers from the event log, written partitioned by order date."""
    history = load_order_headers(None, events_table(spark, data_dir), read_table(spark, data_dir, "site_master"))
    staged = write_stage(history, scratch_path(spark, "order_header"),
                         partition_by=["order_date"], cluster_by=["order_id"])
    return staged.select(*HEADER_COLUMNS)


def line_rows(events: DataFrame) -> DataFrame:
    """One line candidate per (sales snapshot, line) with typed values and pivoted charges."""
    lines = events.select("order_id", "event_ts", "event_id", "market", F.explode("lines").alias("l"))
    charges = F.col("l.charges")

    def charge_max(name: str) -> Column:
        amounts = F.transform(charges, lambda c: F.when(c["name"] == name, lenient_decimal(c["amount"], 15, 2))
                              .otherwise(F.lit(0).cast("decimal(15,2)")))
        return F.coalesce(F.array_max(amounts), F.lit(0).cast("decimal(15,2)"))

    return lines.select(
        F.col("l.line_id").alias("line_id"), F.col("event_ts").alias("valid_from"), "event_id", "order_id", "market",
        blank_to_null(F.col("l.linked_line_id")).alias("linked_line_id"),
        F.col("l.item_id").alias("item_id"),
        F.trim(F.col("l.qty")).try_cast("int").alias("qty"),
        lenient_decimal(F.col("l.unit_price"), 15, 2).alias("unit_price"),
        F.col("l.carrier_service").alias("carrier_service"),
        F.col("l.ship_node").alias("ship_node"),
        charge_max("SHIPPING").alias("shipping_charge"),
        charge_max("DISCOUNT").alias("discount_charge"),
    )


def market_or_default(c: Column) -> Column:
    return F.coalesce(blank_to_null(c), F.lit(DEFAULT_MARKET))


def item_market_map(items: DataFrame) -> DataFrame:
    return key_map(items, ["item_id", "market"], "item_key")


def with_item_keys(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Current item key of each line within its order's market."""
    return lookup_key(lines.withColumn("_rv_market", market_or_default(F.col("market"))), item_market_map(items),
                      ["item_id", "_rv_market"], ["item_id", "market"], "item_key").drop("_rv_market")


def load_order_lines(target: DataFrame | None, events: DataFrame, items: DataFrame) -> DataFrame:
    """The stored line table after a batch of events: LINE_COLUMNS and what a later merge needs."""
    rows = line_rows(sales_events(events, ("returns",)))
    if target is None:
        merged = with_item_keys(assign_entity_keys(build_history(rows, LINE_SPEC), ["line_id"], "line_key"), items)
    else:
        merged = rebuild_versions(target, rows, LINE_SPEC, LINE_ROW, finish=lambda built: with_item_keys(built, items))
    return merged.select(*LINE_COLUMNS, "event_id", "market")


def order_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned order lines with item keys (by the order's market), pivoted charges and return links."""
    history = load_order_lines(None, events_table(spark, data_dir), read_table(spark, data_dir, "item_master"))
    return write_stage(history, scratch_path(spark, "order_line")).select(*LINE_COLUMNS)


def order_lines_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (event row, line), keeping events without lines as one row of NULL line fields."""
    ev = events_table(spark, data_dir)
    flat = ev.select(F.col("context.event_id").alias("event_id"), F.col("order.order_id").alias("order_id"),
                     F.col("order.document_type").alias("document_type"), F.col("order.brand").alias("brand"),
                     F.explode_outer("order.lines").alias("l"))
    return flat.select(
        "event_id", "order_id", "document_type", "brand",
        F.col("l.line_id").alias("line_id"), F.col("l.item_id").alias("item_id"),
        F.col("l.qty").alias("qty"), F.col("l.unit_price").alias("unit_price"),
        F.when(F.col("l.charges").isNull(), F.lit(0)).otherwise(F.size(F.col("l.charges"))).cast("int").alias("n_charges"),
        F.get(F.col("l.schedules"), 0)["schedule_id"].alias("first_schedule_id"),
    )


def order_return_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Original lines named by return events, with the original line's latest sold quantity.

    Repeated event rows need no de-duplication: the sold quantity is a latest pick and the
    output is distinct."""
    head = event_header(events_table(spark, data_dir))
    returns = (head.filter(F.col("document_type") == RETURN_TYPE)
               .select("event_id", F.col("order_id").alias("return_order_id"), F.explode("returns").alias("r"))
               .select("event_id", "return_order_id", F.col("r.order_id").alias("original_order_id"),
                       F.explode(F.col("r.lines")).alias("rl"))
               .select("event_id", "return_order_id", "original_order_id", F.col("rl.line_id").alias("original_line_id")))
    sold = (head.filter(F.col("document_type") == "0001")
            .select("order_id", "event_ts", "event_id", F.explode("lines").alias("l"))
            .groupBy(F.col("order_id").alias("original_order_id"), F.col("l.line_id").alias("original_line_id"))
            .agg(F.max(F.struct("event_ts", "event_id", F.trim(F.col("l.qty")).try_cast("int").alias("qty"))).alias("_rv_s")))
    out = returns.join(sold, ["original_order_id", "original_line_id"], "left")
    return out.select("event_id", "return_order_id", "original_order_id", "original_line_id",
                      F.col("_rv_s.qty").alias("original_qty")).distinct()


def order_line_charge_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (event, line), one column per charge name: max over the line's charges of the amount
    when the name matches, else 0 (so a negative charge reads 0 beside any other charge)."""
    head = event_header(events_table(spark, data_dir))
    lines = head.select("event_id", F.explode("lines").alias("l"))

    def pivot(name):
        amounts = F.transform(F.col("l.charges"), lambda c: F.when(c["name"] == name, lenient_decimal(c["amount"], 15, 2))
                              .otherwise(F.lit(0).cast("decimal(15,2)")))
        return F.coalesce(F.array_max(amounts), F.lit(0).cast("decimal(15,2)"))

    out = lines.select("event_id", F.col("l.line_id").alias("line_id"),
                       *[pivot(n).alias(n.lower()) for n in CHARGE_NAMES])
    return out.groupBy("event_id", "line_id").agg(*[F.max(n.lower()).alias(n.lower()) for n in CHARGE_NAMES])


CHARGE_SPEC = HistorySpec(ids=("line_id", "name", "category"), tracked=("amount",), order=("event_id",),
                          gap="1 millisecond", collapse="unchanged", key="charge_key")


def charge_rows(events: DataFrame) -> DataFrame:
    """One charge per (identity, event): the largest amount among the event's elements (repeated
    event rows fold into the same maximum)."""
    head = event_header(events).filter(F.col("event_ts").isNotNull())
    lines = head.select("event_ts", "event_id", F.explode("lines").alias("l"))
    charges = lines.select("event_ts", "event_id", F.col("l.line_id").alias("line_id"), F.explode(F.col("l.charges")).alias("c"))
    return charges.groupBy("line_id", F.col("c.name").alias("name"), F.col("c.category").alias("category"),
                           F.col("event_ts").alias("valid_from"), "event_id").agg(
        F.max(lenient_decimal(F.col("c.amount"), 15, 2)).alias("amount"))


def load_line_charges(target: DataFrame | None, events: DataFrame, archive: DataFrame | None = None) -> DataFrame:
    """The stored charge table after a batch of events; ``archive`` is all events so far, this batch included,
    without which a late charge between two equal ones can't bring the later one back."""
    rows = charge_rows(events)
    if target is None:
        return assign_entity_keys(build_history(rows, CHARGE_SPEC), list(CHARGE_SPEC.ids), "charge_key")
    return rebuild_versions(target, rows, CHARGE_SPEC, rows.columns, archive=None if archive is None else charge_rows(archive))


def order_line_charge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned line charges identified by (line, name, category) over event time."""
    history = load_line_charges(None, events_table(spark, data_dir))
    out = write_stage(history, scratch_path(spark, "order_line_charge"))
    return out.select("charge_key", "line_id", "name", "category", "amount", "valid_from", "valid_to")


def order_contact_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact phone of each order's latest event, by precedence mobile, day, evening, other."""
    head = event_header(events_table(spark, data_dir))
    latest = head.groupBy("order_id").agg(F.max(F.struct("event_ts", "event_id", "bill_to")).alias("_rv_e"))
    fields = ["mobile", "day", "evening", "other"]
    b = F.col("_rv_e.bill_to")
    source = None
    for f in fields:
        cond = blank_to_null(b[f]).isNotNull()
        source = F.when(cond, F.lit(f)) if source is None else source.when(cond, F.lit(f))
    return latest.select("order_id", first_non_blank(*[b[f] for f in fields]).alias("phone"), source.alias("source"))


def order_header_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry an order's last known market and order date into later events where they are missing."""
    # One row per distinct event row: rows differing anywhere stay separate.
    head = event_header(events_table(spark, data_dir).distinct())
    w = Window.partitionBy("order_id").orderBy("event_ts", "event_id").rowsBetween(Window.unboundedPreceding, 0)
    return head.select(
        "event_id", "order_id",
        F.last(blank_to_null(F.col("market")), ignorenulls=True).over(w).alias("market_filled"),
        F.last(blank_to_null(F.col("order_date_text")), ignorenulls=True).over(w).alias("order_date_filled"),
    )


def order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header and line amounts from event texts: signed gross, net = subtotal + charges, extended value."""
    head = event_header(events_table(spark, data_dir))
    lines = head.select("event_id", "document_type", "totals", F.explode("lines").alias("l"))
    gross = lenient_decimal(F.col("totals.gross"), 15, 2)
    return lines.select(
        "event_id", F.col("l.line_id").alias("line_id"),
        F.when(F.col("document_type") == RETURN_TYPE, -gross).otherwise(gross).alias("gross"),
        (lenient_decimal(F.col("totals.subtotal"), 15, 2) + lenient_decimal(F.col("totals.charges"), 15, 2)).alias("net"),
        (F.trim(F.col("l.qty")).try_cast("int") * lenient_decimal(F.col("l.unit_price"), 15, 2)).alias("extended"),
    ).distinct()


def event_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event and arrival times as the day keys, hours and business dates the loads filter by."""
    ev = events_table(spark, data_dir)
    ts = parse_iso_ts(F.col("context.event_ts"))
    return ev.select(
        F.col("context.event_id").alias("event_id"),
        ts.alias("event_ts"),
        F.date_trunc("second", ts).cast("timestamp_ntz").alias("event_second"),
        F.date_format(ts, "yyyyMMdd").cast("int").alias("day_key"),
        (hour_key(F.col("arrived_at")) == F.col("arrival_hour")).alias("arrival_hour_check"),
        F.to_date(F.convert_timezone(F.lit("UTC"), F.lit("America/Los_Angeles"), ts)).alias("pacific_date"),
    ).distinct()


def arrival_slice(events: DataFrame, checkpoint: Column, now: Column, lag_minutes: int = 10) -> DataFrame:
    """Events with ``checkpoint < arrived_at <= now - lag``; the matching arrival-hour bounds are
    emitted too so that a log partitioned by hour is pruned."""
    high = now - F.expr(f"INTERVAL {lag_minutes} MINUTES")
    return events.filter(
        (F.col("arrival_hour") >= hour_key(checkpoint)) & (F.col("arrival_hour") <= hour_key(high))
        & (F.col("arrived_at") > checkpoint) & (F.col("arrived_at") <= high)
    )


def order_event_arrival_slice(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                              now: str | None = None) -> DataFrame:
    """Select events that arrived after the checkpoint and at least 10 minutes before ``now``;
    land them, then append the new high-water mark to a checkpoint log."""
    ev = events_table(spark, data_dir)
    if checkpoint is None or now is None:
        bounds = ev.agg(F.min("arrived_at").alias("lo"), F.max("arrived_at").alias("hi")).collect()[0]
    cp = ts_lit(checkpoint) if checkpoint else F.lit(bounds["lo"]).cast("timestamp_ntz") - F.expr("INTERVAL 1 MICROSECOND")
    nw = ts_lit(now) if now else F.lit(bounds["hi"]).cast("timestamp_ntz") + F.expr("INTERVAL 10 MINUTES")
    work = scratch_path(spark, "arrival_slice")
    landed = write_stage(arrival_slice(ev, cp, nw), f"{work}/landed", partition_by=["event_type", "arrival_hour"],
                         cluster_by=["arrived_at"])
    mark = landed.agg(F.max("arrived_at").alias("m"), F.count(F.lit(1)).alias("n"))
    mark_row = mark.collect()[0]
    sliced = arrival_slice(ev, cp, nw).count()
    if sliced != mark_row["n"]:
        raise RuntimeError(f"landed {mark_row['n']} rows but the slice holds {sliced}")
    new_mark = F.lit(mark_row["m"]).cast("timestamp_ntz") if mark_row["m"] is not None else cp
    log = spark.range(1).select(F.lit("order_events").alias("extract_id"), new_mark.alias("mark"))
    log.write.mode("append").parquet(f"{work}/checkpoint_log")
    return landed.select(F.col("context.event_id").alias("event_id"), "event_type", "arrived_at",
                         new_mark.alias("new_checkpoint"))


def event_log_append(spark: SparkSession, data_dir: str, split: str = "2022-07-01 00:00:00") -> DataFrame:
    """Append events in two runs to a log partitioned by event type and arrival hour; read it back."""
    ev = events_table(spark, data_dir)
    log = scratch_path(spark, "event_log")
    for run in (F.col("arrived_at") < ts_lit(split), F.col("arrived_at") >= ts_lit(split)):
        # Each folder is written by one task or a few, so the number of files doesn't grow with the number of tasks.
        dealt = ev.filter(run).repartitionByRange("event_type", "arrival_hour", "arrived_at")
        append_partitioned(dealt, log, ["event_type", "arrival_hour"])
    back = spark.read.schema(ev.schema).parquet(log)
    return back.select("event_type", "arrived_at", "arrival_hour", F.col("context.event_id").alias("event_id"),
                       F.col("order.order_id").alias("order_id"))


def item_key_lookup_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order line's item id resolved to the current key within the order's market (default USA)."""
    head = event_header(events_table(spark, data_dir))
    lines = head.select("order_id", market_or_default(F.col("market")).alias("market"), F.explode("lines").alias("l"))
    rows = lines.select("order_id", F.col("l.line_id").alias("line_id"), F.col("l.item_id").alias("item_id"),
                        "market").distinct()
    return lookup_key(rows, item_market_map(read_table(spark, data_dir, "item_master")), ["item_id", "market"],
                      ["item_id", "market"], "item_key")


def node_lookup_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship nodes checked against stores and capacity locations in one union, with their site key."""
    from retailvault.operators.lookups import lookup_union

    head = event_header(events_table(spark, data_dir))
    nodes = head.select(F.explode("lines").alias("l")).select(F.col("l.ship_node").alias("ship_node")) \
        .filter(F.col("ship_node").isNotNull()).distinct()
    sites = read_table(spark, data_dir, "site_master")
    current = sites.filter(F.col("valid_to") == open_end())
    supply = read_table(spark, data_dir, "capacity_supply")
    flagged = lookup_union(nodes, [current, supply], "ship_node", "location_id")
    return lookup_key(flagged, key_map(sites, ["location_id"], "location_key"), ["ship_node"], ["location_id"],
                      "location_key")


def entity_key_assignment(spark: SparkSession, data_dir: str, split: str = "2022-07-01 00:00:00") -> DataFrame:
    """Order keys: ids seen before ``split`` keyed first; later ids numbered above the maximum."""
    ev = events_table(spark, data_dir).select(F.col("order.order_id").alias("order_id"),
                                               F.col("context.event_id").alias("event_id"), "arrived_at")
    early_ids = ev.filter(F.col("arrived_at") < ts_lit(split)).select("order_id").distinct()
    existing = write_stage(assign_entity_keys(early_ids, ["order_id"], "order_key"), scratch_path(spark, "order_keys"))
    rows = ev.select("order_id", "event_id").distinct()
    return assign_entity_keys(rows, ["order_id"], "order_key", existing=existing)


# Reference results in plain SQL (DuckDB dialect) over the raw tables, used by the tests.
_EVENT_TS = ("try_strptime(regexp_replace(trim(context.event_ts), 'Z$', ''), "
             "['%Y-%m-%dT%H:%M:%S.%g', '%Y-%m-%dT%H:%M:%S'])")
_OPEN = "TIMESTAMP '9999-12-31 23:59:59'"
_DEC = "TRY_CAST(trim({}) AS DECIMAL(15,2))"

_SALES = f"""
e AS (SELECT DISTINCT * FROM order_events),
h AS (SELECT context.event_id AS event_id, {_EVENT_TS} AS event_ts, arrived_at, "order".order_id AS order_id,
        "order".order_date AS order_date_text, "order".brand AS brand, "order".market AS market,
        "order".entry_type AS entry_type, "order".document_type AS document_type, "order".totals AS totals,
        "order".lines AS lines
      FROM e WHERE "order".document_type IN ('0001', '0003') AND event_type <> 'DROPSHIP_UPDATE'),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, event_ts ORDER BY arrived_at DESC, event_id DESC) AS rn
      FROM h WHERE event_ts IS NOT NULL) WHERE rn = 1)"""

ORDER_HEADER_HISTORY_SQL = f"""
WITH {_SALES},
r AS (SELECT order_id, event_ts AS valid_from, event_id,
        CAST(coalesce(try_strptime(order_date_text, '%Y%m%d'), try_strptime(substr(order_id, 1, 8), '%Y%m%d')) AS DATE) AS order_date,
        brand, market, entry_type, document_type,
        CASE WHEN document_type = '0003' THEN -{_DEC.format('totals.gross')} ELSE {_DEC.format('totals.gross')} END AS gross,
        {_DEC.format('totals.tax')} AS tax FROM k),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, brand, market, entry_type, document_type, gross, tax
      ORDER BY valid_from, event_id) AS srn FROM r) WHERE srn = 1),
loc AS (SELECT brand, location_type, max(location_key) AS k FROM site_master WHERE valid_to = {_OPEN} GROUP BY 1, 2)
SELECT dense_rank() OVER (ORDER BY order_id) AS order_key, f.order_id, order_date, f.brand, market, entry_type, document_type,
  coalesce(loc.k, -1) AS location_key, gross, tax, valid_from,
  coalesce(lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from, event_id) - INTERVAL 1 MILLISECOND, {_OPEN}) AS valid_to
FROM f LEFT JOIN loc ON loc.brand = f.brand
  AND loc.location_type = CASE WHEN entry_type = 'CALL_CENTER' THEN 'CARE_CENTER' ELSE 'INTERNET' END
"""


def _charge_sql(name: str) -> str:
    return (f"coalesce(list_max(list_transform(l.charges, lambda c: CASE WHEN c.name = '{name}' "
            f"THEN TRY_CAST(trim(c.amount) AS DECIMAL(15,2)) ELSE CAST(0 AS DECIMAL(15,2)) END)), CAST(0 AS DECIMAL(15,2)))")


ORDER_LINE_HISTORY_SQL = f"""
WITH {_SALES},
r AS (SELECT l.line_id AS line_id, k.event_ts AS valid_from, k.event_id, k.order_id, k.market,
        CASE WHEN trim(l.linked_line_id) <> '' THEN l.linked_line_id END AS linked_line_id, l.item_id AS item_id,
        TRY_CAST(trim(l.qty) AS INTEGER) AS qty, {_DEC.format('l.unit_price')} AS unit_price,
        l.carrier_service AS carrier_service, l.ship_node AS ship_node,
        {_charge_sql('SHIPPING')} AS shipping_charge, {_charge_sql('DISCOUNT')} AS discount_charge
      FROM k, unnest(k.lines) AS u(l)),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id, item_id, qty, unit_price, carrier_service, ship_node,
      shipping_charge, discount_charge ORDER BY valid_from, event_id) AS srn FROM r) WHERE srn = 1),
i AS (SELECT item_id, market, max(item_key) AS k FROM item_master WHERE valid_to = {_OPEN} GROUP BY 1, 2)
SELECT dense_rank() OVER (ORDER BY line_id) AS line_key, line_id, order_id, f.item_id, coalesce(i.k, -1) AS item_key, qty,
  unit_price, carrier_service, ship_node, linked_line_id, shipping_charge, discount_charge, valid_from,
  coalesce(lead(valid_from) OVER (PARTITION BY line_id ORDER BY valid_from, event_id) - INTERVAL 1 MILLISECOND, {_OPEN}) AS valid_to
FROM f LEFT JOIN i ON i.item_id = f.item_id
  AND i.market = coalesce(CASE WHEN trim(f.market) <> '' THEN f.market END, 'USA')
"""

ORDER_LINES_FLAT_SQL = """
SELECT context.event_id AS event_id, "order".order_id AS order_id, "order".document_type AS document_type,
  "order".brand AS brand, l.line_id AS line_id, l.item_id AS item_id, l.qty AS qty, l.unit_price AS unit_price,
  coalesce(len(l.charges), 0) AS n_charges, l.schedules[1].schedule_id AS first_schedule_id
FROM order_events LEFT JOIN LATERAL (SELECT unnest("order".lines) AS l) ON true
"""

ORDER_RETURN_LINES_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM order_events),
ret AS (SELECT context.event_id AS event_id, "order".order_id AS return_order_id, r.order_id AS original_order_id, rl.line_id AS original_line_id
        FROM e, unnest("order".returns) AS u(r), unnest(r.lines) AS v(rl) WHERE "order".document_type = '0003'),
sold AS (SELECT "order".order_id AS original_order_id, l.line_id AS original_line_id,
           arg_max_null(TRY_CAST(trim(l.qty) AS INTEGER), ({_EVENT_TS}, context.event_id)) AS original_qty
         FROM e, unnest("order".lines) AS u(l) WHERE "order".document_type = '0001' GROUP BY 1, 2)
SELECT DISTINCT event_id, return_order_id, original_order_id, original_line_id, original_qty
FROM ret LEFT JOIN sold USING (original_order_id, original_line_id)
"""

ORDER_LINE_CHARGE_PIVOT_SQL = f"""
SELECT context.event_id AS event_id, l.line_id AS line_id,
  {', '.join(f"max({_charge_sql(n)}) AS {n.lower()}" for n in CHARGE_NAMES)}
FROM order_events, unnest("order".lines) AS u(l) GROUP BY 1, 2
"""

ORDER_LINE_CHARGE_HISTORY_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM order_events),
c AS (SELECT l.line_id AS line_id, ch.name AS name, ch.category AS category, {_EVENT_TS} AS valid_from,
        context.event_id AS event_id, max(TRY_CAST(trim(ch.amount) AS DECIMAL(15,2))) AS amount
      FROM e, unnest("order".lines) AS u(l), unnest(l.charges) AS v(ch) WHERE {_EVENT_TS} IS NOT NULL GROUP BY 1, 2, 3, 4, 5),
p AS (SELECT *, lag(amount) OVER (PARTITION BY line_id, name, category ORDER BY valid_from, event_id) AS prev,
        row_number() OVER (PARTITION BY line_id, name, category ORDER BY valid_from, event_id) AS rn FROM c),
v AS (SELECT * FROM p WHERE rn = 1 OR prev IS DISTINCT FROM amount)
SELECT dense_rank() OVER (ORDER BY line_id, name NULLS FIRST, category NULLS FIRST) AS charge_key, line_id, name, category, amount,
  valid_from, coalesce(lead(valid_from) OVER (PARTITION BY line_id, name, category ORDER BY valid_from, event_id)
    - INTERVAL 1 MILLISECOND, {_OPEN}) AS valid_to
FROM v
"""

_NB = "CASE WHEN trim({0}) <> '' THEN {0} END"

ORDER_CONTACT_PHONE_SQL = f"""
WITH l AS (SELECT "order".order_id AS order_id,
             arg_max_null("order".bill_to, ({_EVENT_TS}, context.event_id)) AS b FROM order_events GROUP BY 1)
SELECT order_id, coalesce({_NB.format('b.mobile')}, {_NB.format('b.day')}, {_NB.format('b.evening')}, {_NB.format('b.other')}) AS phone,
  CASE WHEN {_NB.format('b.mobile')} IS NOT NULL THEN 'mobile' WHEN {_NB.format('b.day')} IS NOT NULL THEN 'day'
       WHEN {_NB.format('b.evening')} IS NOT NULL THEN 'evening' WHEN {_NB.format('b.other')} IS NOT NULL THEN 'other' END AS source
FROM l
"""

ORDER_HEADER_FORWARD_FILL_SQL = f"""
SELECT context.event_id AS event_id, "order".order_id AS order_id,
  last_value({_NB.format('"order".market')} IGNORE NULLS) OVER w AS market_filled,
  last_value({_NB.format('"order".order_date')} IGNORE NULLS) OVER w AS order_date_filled
FROM (SELECT DISTINCT * FROM order_events)
WINDOW w AS (PARTITION BY "order".order_id ORDER BY {_EVENT_TS}, context.event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

ORDER_AMOUNTS_SQL = f"""
SELECT DISTINCT context.event_id AS event_id, l.line_id AS line_id,
  CASE WHEN "order".document_type = '0003' THEN -{_DEC.format('"order".totals.gross')} ELSE {_DEC.format('"order".totals.gross')} END AS gross,
  {_DEC.format('"order".totals.subtotal')} + {_DEC.format('"order".totals.charges')} AS net,
  TRY_CAST(trim(l.qty) AS INTEGER) * {_DEC.format('l.unit_price')} AS extended
FROM order_events, unnest("order".lines) AS u(l)
"""

EVENT_TIME_PARTS_SQL = f"""
SELECT DISTINCT context.event_id AS event_id, {_EVENT_TS} AS event_ts, date_trunc('second', {_EVENT_TS}) AS event_second,
  CAST(strftime({_EVENT_TS}, '%Y%m%d') AS INTEGER) AS day_key,
  CAST(strftime(arrived_at, '%Y%m%d%H') AS BIGINT) = arrival_hour AS arrival_hour_check,
  CAST(timezone('America/Los_Angeles', timezone('UTC', {_EVENT_TS})) AS DATE) AS pacific_date
FROM order_events
"""

ORDER_EVENT_ARRIVAL_SLICE_SQL = """
SELECT context.event_id AS event_id, event_type, arrived_at, max(arrived_at) OVER () AS new_checkpoint FROM order_events
"""

EVENT_LOG_APPEND_SQL = """
SELECT event_type, arrived_at, arrival_hour, context.event_id AS event_id, "order".order_id AS order_id FROM order_events
"""

ITEM_KEY_LOOKUP_SCOPED_SQL = f"""
WITH r AS (SELECT DISTINCT "order".order_id AS order_id, l.line_id AS line_id, l.item_id AS item_id,
             coalesce({_NB.format('"order".market')}, 'USA') AS market
           FROM order_events, unnest("order".lines) AS u(l)),
i AS (SELECT item_id, market, max(item_key) AS k FROM item_master WHERE valid_to = {_OPEN} GROUP BY 1, 2)
SELECT r.order_id, r.line_id, r.item_id, r.market, coalesce(i.k, -1) AS item_key
FROM r LEFT JOIN i ON i.item_id = r.item_id AND i.market = r.market
"""

NODE_LOOKUP_UNION_SQL = f"""
WITH n AS (SELECT DISTINCT l.ship_node AS ship_node FROM order_events, unnest("order".lines) AS u(l) WHERE l.ship_node IS NOT NULL),
ids AS (SELECT location_id FROM site_master WHERE valid_to = {_OPEN} UNION SELECT location_id FROM capacity_supply),
s AS (SELECT location_id, max(location_key) AS k FROM site_master WHERE valid_to = {_OPEN} GROUP BY 1)
SELECT n.ship_node, n.ship_node IN (SELECT location_id FROM ids WHERE location_id IS NOT NULL) AS known, coalesce(s.k, -1) AS location_key
FROM n LEFT JOIN s ON s.location_id = n.ship_node
"""

ENTITY_KEY_ASSIGNMENT_SQL = """
WITH r AS (SELECT DISTINCT "order".order_id AS order_id, context.event_id AS event_id FROM order_events),
o AS (SELECT "order".order_id AS order_id, min(arrived_at) < TIMESTAMP '2022-07-01' AS early FROM order_events GROUP BY 1),
k AS (SELECT order_id, row_number() OVER (ORDER BY NOT early, order_id) AS order_key FROM o)
SELECT r.order_id, r.event_id, k.order_key FROM r JOIN k USING (order_id)
"""

REFERENCE_SQL = {
    "order_header_history": ORDER_HEADER_HISTORY_SQL,
    "order_line_history": ORDER_LINE_HISTORY_SQL,
    "order_lines_flat": ORDER_LINES_FLAT_SQL,
    "order_return_lines": ORDER_RETURN_LINES_SQL,
    "order_line_charge_pivot": ORDER_LINE_CHARGE_PIVOT_SQL,
    "order_line_charge_history": ORDER_LINE_CHARGE_HISTORY_SQL,
    "order_contact_phone": ORDER_CONTACT_PHONE_SQL,
    "order_header_forward_fill": ORDER_HEADER_FORWARD_FILL_SQL,
    "order_amounts": ORDER_AMOUNTS_SQL,
    "event_time_parts": EVENT_TIME_PARTS_SQL,
    "order_event_arrival_slice": ORDER_EVENT_ARRIVAL_SLICE_SQL,
    "event_log_append": EVENT_LOG_APPEND_SQL,
    "item_key_lookup_scoped": ITEM_KEY_LOOKUP_SCOPED_SQL,
    "node_lookup_union": NODE_LOOKUP_UNION_SQL,
    "entity_key_assignment": ENTITY_KEY_ASSIGNMENT_SQL,
}
