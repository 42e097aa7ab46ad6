"""Post-load quality checks over the feeds and dimensions, as (check, observed, expected, passed) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailvault.operators.quality import (check_nulls, check_row, check_unique, enforce_gate, gate,
                                           run_checks)
from retailvault.sources.tables import read_table


def null_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    till = read_table(spark, data_dir, "till_lines")
    stock = read_table(spark, data_dir, "stock_feed")
    inv = read_table(spark, data_dir, "invoice_feed")
    return run_checks([
        check_nulls(till, "till_item", ["item_id"]),
        check_nulls(stock, "stock_valid_from", ["valid_from"]),
        check_nulls(inv, "invoice_no", ["invoice_no"]),
        check_nulls(till, "till_item_sign_all", ["item_id", "sign"], mode="all"),
        check_nulls(till, "till_item_sign_any", ["item_id", "sign"], mode="any"),
    ])


def duplicate_open_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate keys with more than one open version."""
    return run_checks([
        check_unique(read_table(spark, data_dir, "item_master"), "item_master_open_key", ["item_key"]),
        check_unique(read_table(spark, data_dir, "site_master"), "site_master_open_key", ["location_key"]),
    ])


def duplicate_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural ids (single, or composite with NULL parts equal) repeated among current rows."""
    items = read_table(spark, data_dir, "item_master")
    return run_checks([
        check_unique(items, "item_id", ["item_id"]),
        check_unique(items, "item_id_market", ["item_id", "market"]),
    ])


def distinct_count(df: DataFrame, name: str) -> DataFrame:
    return df.distinct().agg(F.count(F.lit(1)).alias(name))


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suite of scalar pairs over the order events, line statuses and invoice feed."""
    events = read_table(spark, data_dir, "order_events")
    statuses = read_table(spark, data_dir, "line_statuses")
    invoices = read_table(spark, data_dir, "invoice_feed")
    event_lines = events.select(F.explode("order.lines.line_id").alias("line_id")).distinct()
    event_orders = events.select(F.col("order.order_id").alias("order_id")).distinct()
    status_lines = statuses.select("line_id").distinct()
    invoice_orders = invoices.select("order_id").distinct()
    pairs = [
        ("events_distinct_ids", distinct_count(events.select("context.event_id"), "o"), distinct_count(events, "e")),
        ("status_lines_known", distinct_count(status_lines.join(event_lines, "line_id", "left_semi"), "o"),
         distinct_count(status_lines, "e")),
        ("invoice_orders_known", distinct_count(invoice_orders.join(event_orders, "order_id", "left_semi"), "o"),
         distinct_count(invoice_orders, "e")),
    ]
    return run_checks([check_row(o.crossJoin(e), name, F.col("o"), F.col("e")) for name, o, e in pairs])


def load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate measurement of the stock feed: rows, repeated (item, location, update time) ids, passed."""
    stock = read_table(spark, data_dir, "stock_feed")
    return gate(stock, min_rows=10, key=["item_id", "location_id", "stock_updated_at"], max_dupes=10)


def gated(df: DataFrame, key: list[str], min_rows: int = 10, max_dupes: int = 10) -> DataFrame:
    """Pass ``df`` through when the gate passes; raise ``GateError`` (writing nothing) otherwise."""
    enforce_gate(df, min_rows=min_rows, key=key, max_dupes=max_dupes)
    return df


def check_counts_by_scope(source: DataFrame, copy: DataFrame, scope: str, all_name: str = "ALL") -> DataFrame:
    """Row counts of a source and its loaded copy, per scope value and in total."""
    s = source.groupBy(F.col(scope).alias("scope")).agg(F.count(F.lit(1)).alias("source_count"))
    c = copy.groupBy(F.col(scope).alias("scope")).agg(F.count(F.lit(1)).alias("copy_count"))
    per = s.join(c, s["scope"].eqNullSafe(c["scope"]), "full").select(
        F.coalesce(s["scope"], c["scope"]).alias("scope"),
        F.coalesce("source_count", F.lit(0)).alias("source_count"), F.coalesce("copy_count", F.lit(0)).alias("copy_count"))
    total = source.agg(F.count(F.lit(1)).alias("source_count")).crossJoin(copy.agg(F.count(F.lit(1)).alias("copy_count"))) \
        .select(F.lit(all_name).alias("scope"), "source_count", "copy_count")
    out = per.unionByName(total)
    return out.withColumn("passed", F.col("source_count") == F.col("copy_count"))


def check_load_complete(landed: DataFrame, target: DataFrame, name: str) -> DataFrame:
    """Distinct landed rows (all columns, NULL equal) against the target rows of the same load."""
    o = landed.distinct().agg(F.count(F.lit(1)).alias("o"))
    e = target.agg(F.count(F.lit(1)).alias("e"))
    return check_row(o.crossJoin(e), name, F.col("o"), F.col("e"))


# Reference results in plain SQL (DuckDB dialect) over the raw tables, used by the tests.
_OPEN = "TIMESTAMP '9999-12-31 23:59:59'"


def _check(name: str, observed: str, expected: str = "0") -> str:
    return (f"SELECT '{name}' AS check_name, CAST(({observed}) AS BIGINT) AS observed, CAST(({expected}) AS BIGINT) AS expected, "
            f"({observed}) = ({expected}) AS passed")


NULL_KEY_CHECK_SQL = " UNION ALL ".join([
    _check("till_item", "SELECT count(*) FROM till_lines WHERE item_id IS NULL"),
    _check("stock_valid_from", "SELECT count(*) FROM stock_feed WHERE valid_from IS NULL"),
    _check("invoice_no", "SELECT count(*) FROM invoice_feed WHERE invoice_no IS NULL"),
    _check("till_item_sign_all", "SELECT count(*) FROM till_lines WHERE item_id IS NULL AND sign IS NULL"),
    _check("till_item_sign_any", "SELECT count(*) FROM till_lines WHERE item_id IS NULL OR sign IS NULL"),
])

DUPLICATE_OPEN_KEY_CHECK_SQL = " UNION ALL ".join([
    _check("item_master_open_key", f"SELECT count(*) FROM (SELECT item_key FROM item_master WHERE valid_to = {_OPEN} GROUP BY 1 HAVING count(*) > 1)"),
    _check("site_master_open_key", f"SELECT count(*) FROM (SELECT location_key FROM site_master WHERE valid_to = {_OPEN} GROUP BY 1 HAVING count(*) > 1)"),
])

DUPLICATE_ID_CHECK_SQL = " UNION ALL ".join([
    _check("item_id", f"SELECT count(*) FROM (SELECT item_id FROM item_master WHERE valid_to = {_OPEN} GROUP BY 1 HAVING count(*) > 1)"),
    _check("item_id_market", f"SELECT count(*) FROM (SELECT item_id, market FROM item_master WHERE valid_to = {_OPEN} GROUP BY 1, 2 HAVING count(*) > 1)"),
])

QUALITY_SUITE_SQL = " UNION ALL ".join([
    _check("events_distinct_ids", "SELECT count(DISTINCT context.event_id) FROM order_events",
           "SELECT count(*) FROM (SELECT DISTINCT * FROM order_events)"),
    _check("status_lines_known", "SELECT count(DISTINCT line_id) FROM line_statuses WHERE line_id IN "
           "(SELECT l.line_id FROM order_events, unnest(\"order\".lines) AS u(l))",
           "SELECT count(DISTINCT line_id) FROM line_statuses"),
    _check("invoice_orders_known", "SELECT count(DISTINCT order_id) FROM invoice_feed WHERE order_id IN "
           "(SELECT \"order\".order_id FROM order_events)", "SELECT count(DISTINCT order_id) FROM invoice_feed"),
])

LOAD_GATE_SQL = """
WITH c AS (SELECT (SELECT count(*) FROM stock_feed) AS rows,
  (SELECT count(*) FROM (SELECT item_id, location_id, stock_updated_at FROM stock_feed GROUP BY 1, 2, 3 HAVING count(*) > 1)) AS duplicated_ids)
SELECT rows, duplicated_ids, rows > 0 AND rows >= 10 AND duplicated_ids <= 10 AS passed FROM c
"""

REFERENCE_SQL = {
    "null_key_check": NULL_KEY_CHECK_SQL,
    "duplicate_open_key_check": DUPLICATE_OPEN_KEY_CHECK_SQL,
    "duplicate_id_check": DUPLICATE_ID_CHECK_SQL,
    "quality_suite": QUALITY_SUITE_SQL,
    "load_gate": LOAD_GATE_SQL,
}
