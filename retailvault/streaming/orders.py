"""Order-header history kept current from the order-event stream.

Each micro-batch archives its events (the archive is the event log, partitioned by
batch, without the order lines and other parts that no header needs) and rebuilds the
headers of the orders it touched from all their archived events, so late events (older than the current version) land in order and the
final table equals the batch job over all events, whatever the batch boundaries.
There is no lateness cutoff.  A replayed batch that was already committed is skipped; an
uncommitted one recomputes the same result in a new attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailvault.operators.history import rebuild_versions
from retailvault.plans.orders import HEADER_COLUMNS, HEADER_ROW, HEADER_SPEC, NOT_IN_HEADERS, header_rows, \
    merge_header_history, sales_events, with_location
from retailvault.streaming.state import BatchStore


def header_batch(store: BatchStore, event_schema: StructType, history_schema: StructType):
    def run(batch: DataFrame, batch_id: int) -> None:
        if not store.begin(batch_id):
            return
        base = store.base(batch_id)
        store.write_part(batch, "events", batch_id)
        touched = batch.select(F.col("order.order_id").alias("order_id")).distinct()
        archive = store.read_parts("events", batch_id, event_schema)
        relevant = archive.join(touched, F.col("order.order_id") == touched["order_id"], "left_semi")
        # The merge reads these rows several times, so the archive is searched once and they are kept.
        rows = store.write(header_rows(sales_events(relevant, NOT_IN_HEADERS)), "header_rows", batch_id)
        target = store.read("history", base, history_schema)
        if target is None:
            history = merge_header_history(None, rows)
        else:
            history = rebuild_versions(target, rows, HEADER_SPEC, HEADER_ROW, archive=rows)
        store.write(history.select(*history_schema.fieldNames()), "history", batch_id)
        store.commit(batch_id)

    return run


def run_order_header_stream(spark: SparkSession, event_source: str, sites: DataFrame, state_root: str,
                            files_per_trigger: int = 1) -> DataFrame:
    """Run the stream over everything available and return the header history with location keys."""
    events = spark.read.parquet(event_source)
    event_schema = events.withColumn("order", F.col("order").dropFields(*NOT_IN_HEADERS)).schema  # a batch is read with all its columns
    empty = spark.createDataFrame([], event_schema)
    history_schema = merge_header_history(None, header_rows(sales_events(empty, NOT_IN_HEADERS))).schema
    store = BatchStore(spark, f"{state_root}/state")
    stream = spark.readStream.schema(event_schema).option("maxFilesPerTrigger", files_per_trigger).parquet(event_source)
    query = (stream.writeStream.foreachBatch(header_batch(store, event_schema, history_schema))
             .option("checkpointLocation", f"{state_root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    history = store.read("history", store.latest(), history_schema)
    return with_location(history, sites).select(*HEADER_COLUMNS)
