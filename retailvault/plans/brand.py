"""One brand's own order system, loaded into the layout that all order sources share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType, TimestampNTZType

from retailvault.functions.constants import ts_lit
from retailvault.operators.history import HistorySpec, latest_by, load_in_runs
from retailvault.operators.lookups import key_map, lookup_key
from retailvault.operators.shape import choose_start, conform_to_schema
from retailvault.plans.purchasing import record_rows
from retailvault.session import scratch_path
from retailvault.sources.tables import read_table

SPLIT = "2022-07-01 00:00:00"
#: Columns of the order table that every order source is widened to; what a source lacks is null.
SHARED_ORDER = StructType([
    StructField("sales_id", StringType()), StructField("order_date", DateType()), StructField("modified_at", TimestampNTZType()),
    StructField("created_at", TimestampNTZType()), StructField("original_sales_id", StringType()), StructField("txn_type", StringType()),
    StructField("channel", StringType()), StructField("market", StringType()), StructField("entry_type", StringType()),
    StructField("gross", DecimalType(15, 2)), StructField("net", DecimalType(15, 2)), StructField("tax", DecimalType(15, 2)),
    StructField("source", StringType()), StructField("location_key", LongType())])

ORDER_SPEC = HistorySpec(ids=("sales_id", "order_date"), start="modified_at", collapse="none", key="order_key")
LINE_SPEC = HistorySpec(ids=("line_id",), collapse="none", key="line_key")
LINE_ROW = ["line_id", "valid_from", "unit_price", "qty", "line_number", "item_id", "sales_id", "product_line"]


def load_brand_orders(spark: SparkSession, data_dir: str, path: str, split: str) -> DataFrame:
    """The shared order table with the brand's orders: every header that it sends is a version."""
    given = record_rows(read_table(spark, data_dir, "brand_feed"), "header").dropna(subset=["sales_id", "created_at", "modified_at"])
    rows = latest_by(given.withColumn("order_date", F.to_date("created_at")), ["sales_id", "order_date", "modified_at"],
                     ["total_sale", "net_sale", "channel", "original_sales_id", "created_at"])
    kind = F.when(F.col("sales_id").startswith("RET"), "RETURN").otherwise("SALE")
    wide = conform_to_schema(rows.withColumns({"txn_type": kind, "gross": F.col("total_sale"), "net": F.col("net_sale")}), SHARED_ORDER,
                             defaults={"source": "BRAND", "location_key": -1})
    channels = key_map(read_table(spark, data_dir, "merch_master"), ["entity_id"], "location_id", where=F.col("kind") == "CHANNEL")
    sites = key_map(read_table(spark, data_dir, "site_master"), ["location_id"], "location_key")

    def finish(versions: DataFrame) -> DataFrame:
        first = F.row_number().over(Window.partitionBy("sales_id", "order_date").orderBy("modified_at")) == 1
        started = versions.withColumn("_rv_first", first).withColumn("valid_from", choose_start(F.col("created_at"), F.col("modified_at"), F.col("_rv_first")))
        booked = lookup_key(started.drop("_rv_first"), channels, ["channel"], ["entity_id"], "location_id", default=None)
        return lookup_key(booked.withColumn("location_id", F.coalesce("location_id", F.lit("-1"))), sites, ["location_id"], ["location_id"], "location_key")

    runs = [F.col("modified_at") < ts_lit(split), F.col("modified_at") >= ts_lit(split)]
    return load_in_runs(wide, runs, ORDER_SPEC, wide.columns, path, finish)


def brand_orders(spark: SparkSession, data_dir: str, split: str = SPLIT) -> DataFrame:
    """The brand's orders, each booked to the location of its sales channel."""
    return load_brand_orders(spark, data_dir, scratch_path(spark, "brand_orders"), split).select(
        "order_key", "sales_id", "order_date", "original_sales_id", "txn_type", "location_id", "location_key", "gross", "net", "modified_at",
        "valid_from", "valid_to")


def brand_order_lines(spark: SparkSession, data_dir: str, split: str = SPLIT) -> DataFrame:
    """The brand's order lines, loaded after their headers; lines without a header stay."""
    path = scratch_path(spark, "brand_order_lines")
    headers = load_brand_orders(spark, data_dir, f"{path}/orders", split)
    orders = headers.groupBy("sales_id").agg(F.max_by("order_key", "order_date").alias("order_key"))
    items = key_map(read_table(spark, data_dir, "item_master"), ["item_id"], "item_key", where=F.col("market") == "USA")
    given = record_rows(read_table(spark, data_dir, "brand_feed"), "line").dropna(subset=["line_id", "created_at"])
    rows = latest_by(given.withColumnRenamed("created_at", "valid_from"), ["line_id", "valid_from"], LINE_ROW[2:])

    def finish(versions: DataFrame) -> DataFrame:
        keyed = lookup_key(versions, orders, ["sales_id"], ["sales_id"], "order_key")
        return lookup_key(keyed, items, ["item_id"], ["item_id"], "item_key")

    runs = [F.col("valid_from") < ts_lit(split), F.col("valid_from") >= ts_lit(split)]
    table = load_in_runs(rows, runs, LINE_SPEC, LINE_ROW, f"{path}/lines", finish)
    return table.select("line_key", "line_id", "order_key", "sales_id", (F.col("line_number") * 10).cast("int").alias("sub_line"), "item_id", "item_key",
                        "product_line", F.col("qty").cast("int").alias("qty"), "unit_price", "valid_from", "valid_to")


# Reference results in plain SQL (DuckDB dialect) over the raw tables, used by the tests.
_OPEN = "TIMESTAMP '9999-12-31 23:59:59'"
_ORDERS = """h AS (SELECT header.*, CAST(header.created_at AS DATE) AS order_date FROM brand_feed
  WHERE header.sales_id IS NOT NULL AND header.created_at IS NOT NULL AND header.modified_at IS NOT NULL),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sales_id, order_date, modified_at ORDER BY total_sale DESC NULLS LAST, net_sale DESC NULLS LAST,
        channel DESC NULLS LAST, original_sales_id DESC NULLS LAST, created_at DESC) AS bn FROM h) WHERE bn = 1),
ok AS (SELECT sales_id, order_date, row_number() OVER (ORDER BY min(modified_at) >= TIMESTAMP '2022-07-01', sales_id, order_date) AS order_key FROM b GROUP BY 1, 2)"""

BRAND_ORDERS_SQL = f"""
WITH {_ORDERS},
c AS (SELECT entity_id, max(location_id) AS location_id FROM merch_master WHERE kind = 'CHANNEL' AND valid_to = {_OPEN} GROUP BY 1),
s AS (SELECT location_id, max(location_key) AS location_key FROM site_master WHERE valid_to = {_OPEN} GROUP BY 1)
SELECT order_key, b.sales_id, b.order_date, original_sales_id, CASE WHEN b.sales_id LIKE 'RET%' THEN 'RETURN' ELSE 'SALE' END AS txn_type,
  coalesce(c.location_id, '-1') AS location_id, coalesce(location_key, -1) AS location_key, total_sale AS gross, net_sale AS net, modified_at,
  CASE WHEN row_number() OVER w = 1 THEN created_at ELSE modified_at END AS valid_from,
  coalesce(lead(modified_at) OVER w - INTERVAL 1 SECOND, {_OPEN}) AS valid_to
FROM b JOIN ok USING (sales_id, order_date) LEFT JOIN c ON c.entity_id = channel LEFT JOIN s ON s.location_id = c.location_id
WINDOW w AS (PARTITION BY b.sales_id, b.order_date ORDER BY modified_at)
"""

BRAND_ORDER_LINES_SQL = f"""
WITH {_ORDERS},
o AS (SELECT sales_id, arg_max(order_key, order_date) AS order_key FROM ok GROUP BY 1),
l AS (SELECT * FROM (SELECT line.*, row_number() OVER (PARTITION BY line.line_id, line.created_at ORDER BY line.unit_price DESC NULLS LAST, line.qty DESC NULLS LAST,
        line.line_number DESC NULLS LAST, line.item_id DESC NULLS LAST, line.sales_id DESC NULLS LAST, line.product_line DESC NULLS LAST) AS ln
      FROM brand_feed WHERE line.line_id IS NOT NULL AND line.created_at IS NOT NULL) WHERE ln = 1),
k AS (SELECT line_id, row_number() OVER (ORDER BY min(created_at) >= TIMESTAMP '2022-07-01', line_id) AS line_key FROM l GROUP BY 1),
i AS (SELECT item_id, max(item_key) AS item_key FROM item_master WHERE market = 'USA' AND valid_to = {_OPEN} GROUP BY 1)
SELECT line_key, line_id, coalesce(order_key, -1) AS order_key, l.sales_id, CAST(trunc(line_number * 10) AS INTEGER) AS sub_line, l.item_id,
  coalesce(item_key, -1) AS item_key, product_line, CAST(trunc(qty) AS INTEGER) AS qty, unit_price, created_at AS valid_from,
  coalesce(lead(created_at) OVER (PARTITION BY line_id ORDER BY created_at) - INTERVAL 1 SECOND, {_OPEN}) AS valid_to
FROM l JOIN k USING (line_id) LEFT JOIN o ON o.sales_id = l.sales_id LEFT JOIN i ON i.item_id = l.item_id
"""

REFERENCE_SQL = {"brand_orders": BRAND_ORDERS_SQL, "brand_order_lines": BRAND_ORDER_LINES_SQL}
