"""Invoice load as a stream: invoices wait in a parking table until their order arrives.

Both feeds are read as streams and unioned into one micro-batch stream: invoice
rows, and order ids from the order events.  Each micro-batch adds its order ids to
the known-order set, retries every parked invoice together with the new ones,
archives the rows that became ready, parks the rest, and rebuilds the history of
the invoices it touched from the archive.  The result is independent of how the
rows are cut into micro-batches, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from retailvault.plans.invoices import OUTPUT_COLUMNS, load_invoices, split_ready
from retailvault.streaming.state import BatchStore

ORDER_IDS = StructType([StructField("order_id", StringType())])


def invoice_batch(store: BatchStore, feed_schema: StructType):
    """The ``foreachBatch`` function of the invoice stream."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not store.begin(batch_id):
            return
        base = store.base(batch_id)
        invoices = batch.filter(F.col("kind") == "invoice").select("invoice.*")
        store.write_part(batch.filter(F.col("kind") == "order").select("order_id").distinct(), "known", batch_id)
        known = store.read_parts("known", batch_id, ORDER_IDS).distinct()
        parked_before = store.read("parked", base, feed_schema)
        candidates = invoices if parked_before is None else invoices.unionByName(parked_before)
        ready, parked = split_ready(candidates, known)
        store.write(parked, "parked", batch_id)
        store.write_part(ready, "archive", batch_id)
        archive = store.read_parts("archive", batch_id, feed_schema)
        target = store.read("history", base, history_schema(spark, feed_schema)) if base is not None else None
        if target is None:
            history = load_invoices(None, archive)
        else:
            history = load_invoices(target, ready, archive=archive)
        store.write(history, "history", batch_id)
        store.commit(batch_id)

    return run


def history_schema(spark: SparkSession, feed_schema: StructType) -> StructType:
    empty = spark.createDataFrame([], feed_schema)
    return load_invoices(None, empty).schema


def run_invoice_stream(spark: SparkSession, invoice_source: str, event_source: str, state_root: str,
                       files_per_trigger: int = 1) -> DataFrame:
    """Run the stream over everything available (``availableNow``) and return the invoice history.

    ``invoice_source`` and ``event_source`` are folders of Parquet files of the invoice feed
    and the order events.  Progress is kept in ``<state_root>/checkpoint``; rerunning resumes.
    """
    feed_schema = spark.read.parquet(invoice_source).schema
    event_schema = spark.read.parquet(event_source).schema
    inv = (spark.readStream.schema(feed_schema).option("maxFilesPerTrigger", files_per_trigger).parquet(invoice_source)
           .select(F.lit("invoice").alias("kind"), F.struct(*feed_schema.fieldNames()).alias("invoice"),
                   F.lit(None).cast("string").alias("order_id")))
    ev = (spark.readStream.schema(event_schema).option("maxFilesPerTrigger", files_per_trigger).parquet(event_source)
          .select(F.lit("order").alias("kind"), F.lit(None).cast(inv.schema["invoice"].dataType).alias("invoice"),
                  F.col("order.order_id").alias("order_id")))
    store = BatchStore(spark, f"{state_root}/state")
    query = (inv.unionByName(ev).writeStream.foreachBatch(invoice_batch(store, feed_schema))
             .option("checkpointLocation", f"{state_root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    latest = store.latest()
    return store.read("history", latest, history_schema(spark, feed_schema)).select(*OUTPUT_COLUMNS)


def parked_invoices(spark: SparkSession, state_root: str, feed_schema: StructType) -> DataFrame:
    """The parking table as left by the latest committed batch."""
    store = BatchStore(spark, f"{state_root}/state")
    return store.read("parked", store.latest(), feed_schema)
