"""Micro-batch state: an uncommitted attempt is never read and a committed batch is skipped on replay."""

from datetime import datetime

from retailvault.session import scratch_path
from retailvault.streaming.orders import run_order_header_stream
from retailvault.streaming.state import BatchStore


def test_replay_ignores_failed_attempt_and_skips_committed(spark):
    store = BatchStore(spark, scratch_path(spark, "state"))
    schema = spark.range(1).schema
    assert store.begin(0)
    store.write(spark.range(3), "t", 0)
    store.write_part(spark.range(2), "log", 0)
    store.commit(0)
    # An attempt of batch 1 that fails before its commit.
    assert store.begin(1)
    store.write(spark.range(100), "t", 1)
    store.write_part(spark.range(100), "log", 1)
    # The replay of batch 1 reads batch 0's committed state, not the failed attempt.
    assert store.begin(1)
    assert store.base(1)[0] == 0 and store.read("t", store.base(1), schema).count() == 3
    store.write_part(spark.range(5), "log", 1)
    assert store.read_parts("log", 1, schema).count() == 2 + 5
    store.write(spark.range(4), "t", 1)
    store.commit(1)
    assert store.read("t", store.latest(), schema).count() == 4
    assert not store.begin(1)


EVENT = """event_type string, arrived_at timestamp_ntz, arrival_hour long, context struct<event_id string, event_ts string>,
    order struct<order_id string, document_type string, order_date string, brand string, entry_type string, market string,
    bill_to struct<mobile string>, totals struct<gross string, tax string>, lines array<struct<line_id string>>, returns array<struct<order_id string>>>"""


def test_order_headers_from_an_archive_without_lines(spark):
    """Made-up events of one order; the second to arrive is the older one."""
    root = scratch_path(spark, "order_stream_test")
    for arrived, (day, gross) in enumerate([(3, "30.00"), (2, "20.00")], 4):
        order = ("A1", "0001", "2022-01-01", "B", "WEB", "USA", ("1",), (gross, "1.00"), [("L1",)], [("A0",)])
        event = ("ORDER_UPDATE", datetime(2022, 1, arrived), 1, (f"e{day}", f"2022-01-0{day}T00:00:00Z"), order)
        spark.createDataFrame([event], EVENT).coalesce(1).write.mode("append").parquet(f"{root}/in")
    sites = spark.sql("""SELECT 7L AS location_key, 'B' AS brand, 'INTERNET' AS location_type,
        TIMESTAMP_NTZ '2020-01-01 00:00:00' AS valid_from, TIMESTAMP_NTZ '9999-12-31 23:59:59' AS valid_to""")
    history = run_order_header_stream(spark, f"{root}/in", sites, root).orderBy("valid_from").collect()
    assert [(r.valid_from.day, str(r.gross), r.location_key, r.valid_to.year) for r in history] == [(2, "20.00", 7, 2022), (3, "30.00", 7, 9999)]
    archived = spark.read.parquet(f"{root}/state/events")
    assert archived.count() == 2 and not {"lines", "returns", "bill_to"} & set(archived.schema["order"].dataType.fieldNames())
