"""Orders of all sales channels in one table, and the company's daily sales from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DecimalType, LongType, StringType, StructField, StructType

from retailvault.functions.constants import open_end
from retailvault.operators.history import build_history, latest_by
from retailvault.operators.lookups import lookup_key
from retailvault.operators.shape import conform_to_schema
from retailvault.plans.brand import BRAND_ORDERS_SQL, brand_orders
from retailvault.plans.orders import (HEADER_SPEC, NOT_IN_HEADERS, ORDER_HEADER_HISTORY_SQL, RETURN_TYPE, events_table, header_rows, sales_events,
                                      with_location)
from retailvault.plans.store_sales import (POS_ORDER_HEADER_HISTORY_SQL, STORE_INVOICE_HISTORY_SQL, good_lines, invoice_headers, pos_order_versions,
                                           store_key_map, transactions)
from retailvault.session import scratch_path
from retailvault.sources.parts import read_parts, write_parts
from retailvault.sources.tables import read_table, write_stage

#: Every source's orders in the same columns; the amount of a return is positive.
CHANNEL_ORDER = StructType([
    StructField("source", StringType()), StructField("order_id", StringType()), StructField("sale_date", DateType()),
    StructField("is_return", BooleanType()), StructField("location_key", LongType()), StructField("amount", DecimalType(20, 4))])


def current(versions: DataFrame) -> DataFrame:
    return versions.filter(F.col("valid_to") == open_end())


def positive_returns(amount: str) -> F.Column:
    """The amount of a source that stores returns as negative."""
    return F.when(F.col("is_return"), -F.col(amount)).otherwise(F.col(amount))


def till_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sales and returns that were not voided, with the total of their newest invoice."""
    headers = current(pos_order_versions(transactions(spark, data_dir))).filter("status = 'COMPLETE'").select(
        "transaction_id", F.to_date("valid_from").alias("sale_date"), (F.col("txn_type") == "RETURN").alias("is_return"))
    totals = latest_by(invoice_headers(good_lines(spark, data_dir)), ["transaction_id"], ["valid_from"]).select("transaction_id", "store_id", "total_amount")
    keyed = lookup_key(headers.join(totals, "transaction_id"), store_key_map(spark, data_dir), ["store_id"], ["location_id"], "location_key")
    return keyed.withColumns({"order_id": F.col("transaction_id"), "amount": positive_returns("total_amount")})


def online_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current headers of online orders."""
    headers = current(build_history(header_rows(sales_events(events_table(spark, data_dir), NOT_IN_HEADERS)), HEADER_SPEC))
    orders = with_location(headers, read_table(spark, data_dir, "site_master")).withColumn("is_return", F.col("document_type") == RETURN_TYPE)
    return orders.withColumns({"sale_date": F.col("order_date"), "amount": positive_returns("gross")})


def brand_channel_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current headers of the brand's own order system, which stores returns as positive."""
    return current(brand_orders(spark, data_dir)).withColumns({
        "order_id": F.col("sales_id"), "sale_date": F.col("order_date"), "is_return": F.col("txn_type") == "RETURN", "amount": F.col("gross")})


SOURCES = {"TILL": till_orders, "ONLINE": online_orders, "BRAND": brand_channel_orders}


def reload_source(orders: DataFrame, path: str, source: str) -> None:
    """Replace one source's orders in the shared table at ``path``; the other sources' files are neither read nor written.

    A load without orders leaves what the source had.
    """
    rows = conform_to_schema(orders.withColumn("source", F.lit(source)), CHANNEL_ORDER)
    staged = write_stage(rows, scratch_path(orders.sparkSession, f"orders_{source.lower()}"))
    write_parts(staged, path, F.col("source"), cluster_by=["sale_date", "order_id"])


def daily_sales(orders: DataFrame) -> DataFrame:
    """Sales and returns per day, source and location; orders without a date are left out."""
    amount = F.coalesce("amount", F.lit(0))
    money = {"sold": F.sum(F.when(F.col("is_return"), 0).otherwise(amount)), "returned": F.sum(F.when(F.col("is_return"), amount).otherwise(0))}
    days = orders.withColumn("is_return", F.coalesce("is_return", F.lit(False))).filter("sale_date IS NOT NULL") \
        .groupBy("sale_date", "source", F.coalesce("location_key", F.lit(-1)).cast("long").alias("location_key")).agg(
            F.count_if(~F.col("is_return")).alias("sales"), F.count_if(F.col("is_return")).alias("returns"),
            *[v.cast("decimal(30,4)").alias(name) for name, v in money.items()])
    return days.withColumn("net", (F.col("sold") - F.col("returned")).cast("decimal(30,4)"))


def daily_channel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales of store tills, online orders and the brand's own system, loaded one after the other into one table."""
    path = scratch_path(spark, "channel_orders")
    for source, orders in SOURCES.items():
        reload_source(orders(spark, data_dir), path, source)
    stored = read_parts(spark, path)
    return daily_sales(spark.createDataFrame([], CHANNEL_ORDER) if stored is None else stored)


# Reference result in plain SQL (DuckDB dialect) over the raw tables, used by the tests.
_OPEN = "TIMESTAMP '9999-12-31 23:59:59'"
DAILY_CHANNEL_SALES_SQL = f"""
WITH tills AS ({POS_ORDER_HEADER_HISTORY_SQL}), invoices AS ({STORE_INVOICE_HISTORY_SQL}), online AS ({ORDER_HEADER_HISTORY_SQL}), own AS ({BRAND_ORDERS_SQL}),
o AS (SELECT CAST(t.valid_from AS DATE) AS sale_date, 'TILL' AS source, i.location_key, t.txn_type = 'RETURN' AS r,
        CASE WHEN t.txn_type = 'RETURN' THEN -total_amount ELSE total_amount END AS amount
      FROM tills t JOIN invoices i USING (transaction_id) WHERE t.valid_to = {_OPEN} AND i.valid_to = {_OPEN} AND status = 'COMPLETE'
      UNION ALL
      SELECT order_date, 'ONLINE', location_key, document_type = '0003', CASE WHEN document_type = '0003' THEN -gross ELSE gross END FROM online
      WHERE valid_to = {_OPEN}
      UNION ALL
      SELECT order_date, 'BRAND', coalesce(location_key, -1), txn_type = 'RETURN', gross FROM own WHERE valid_to = {_OPEN})
SELECT sale_date, source, location_key, count(*) FILTER (NOT r) AS sales, count(*) FILTER (r) AS returns,
  coalesce(sum(amount) FILTER (NOT r), 0) AS sold, coalesce(sum(amount) FILTER (r), 0) AS returned,
  coalesce(sum(amount) FILTER (NOT r), 0) - coalesce(sum(amount) FILTER (r), 0) AS net
FROM o WHERE sale_date IS NOT NULL GROUP BY 1, 2, 3
"""

REFERENCE_SQL = {"daily_channel_sales": DAILY_CHANNEL_SALES_SQL}
