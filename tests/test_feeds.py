"""Loads of later batches over small tables that the tests make up."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from retailvault.operators.history import HistorySpec, load_snapshot
from retailvault.plans import brand, invoice_events, order_batches, orders, parked_invoices, purchasing
from retailvault.sources import parts
from retailvault.sources.tables import read_table


@pytest.fixture
def tables(spark, data_root, tmp_path):
    """Writes rows (dicts; absent fields are null) as tables with the real schemas and returns their folder."""
    def write(**given):
        for name in ["order_events", "invoice_events", "invoice_feed", "item_master", "site_master", "merch_master", "merch_feed", "brand_feed"]:
            schema = read_table(spark, os.path.join(data_root, "sf0.001"), name).schema
            spark.createDataFrame(given.get(name, []), schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


def day(month, number=1, hour=0):
    return dt.datetime(2022, month, number, hour)


def order(order_id, arrived, event="1", gross="10", returns=(), charge="1", **fields):
    line = {"line_id": f"{order_id}-1", "charges": [{"name": "SHIPPING", "category": "c", "amount": charge}]}
    return {"event_type": "ORDER_CREATE", "arrived_at": arrived, "arrival_hour": 0, "context": {"event_id": event, "event_ts": fields.pop("ts", arrived.isoformat())},
            "order": {"order_id": order_id, "document_type": "0001", "totals": {"gross": gross}, "lines": [line],
                      "returns": [{"order_id": r, "lines": []} for r in returns], **fields}}


def test_only_touched_days_are_written_again(spark, tables, data_root, tmp_path):
    folder = tables()
    schema, sites = read_table(spark, folder, "order_events").schema, read_table(spark, folder, "site_master")
    first = spark.createDataFrame([order("20220101A", day(1)), order("20220101B", day(1)), order("20220102A", day(1, 2))], schema)
    batch = spark.createDataFrame([order("20220101A", day(2), "2", "20"), order("20220101A", day(3), "3", "10", ts=day(1, 1, 5).isoformat()),
                                   order("20220103A", day(2)), order(None, day(2))], schema)
    path = str(tmp_path / "stored")
    order_batches.merge_order_days(spark, path, first, sites)

    def files():
        return {str(p): p.stat().st_mtime_ns for p in (tmp_path / "stored" / "headers").rglob("part-*.parquet") if "20220102" in str(p)}

    untouched = files()
    gained = order_batches.merge_order_days(spark, path, batch, sites)
    assert {tuple(r) for r in gained.collect()} == {("20220101", 1, 0, 1, 2), ("20220103", 1, 1, 0, 1)}
    assert files() == untouched
    stored = parts.read_parts(spark, f"{path}/headers")
    expected = orders.load_order_headers(None, first.unionByName(batch).filter("order.order_id IS NOT NULL"), sites)
    rows = lambda df: sorted(map(repr, df.drop("order_key").select("order_id", "gross", "valid_from", "valid_to").collect()))
    assert rows(stored) == rows(expected)
    keys = {r.order_id: r.order_key for r in stored.select("order_id", "order_key").distinct().collect()}
    assert keys == {"20220101A": 1, "20220101B": 2, "20220102A": 3, "20220103A": 4}
    again = order_batches.merge_order_days(spark, path, batch, sites)
    assert {r.versions_before == r.versions_after for r in again.collect()} == {True}
    assert sorted(map(repr, parts.read_parts(spark, f"{path}/headers").collect())) == sorted(map(repr, stored.collect()))


def test_linked_orders_are_stored_or_of_the_batch(spark, tables):
    folder = tables(order_events=[order("A", day(1)), order("B", day(8), returns=["A"]), order("C", day(8), returns=["B", "A"]), order("D", day(8), returns=["X"]),
                                  order("E", day(8))])
    assert {tuple(r) for r in order_batches.linked_order_keys(spark, folder).collect()} == {("B", 2, "A", 1), ("C", 3, "B", 2), ("D", 4, "X", -1), ("E", 5, None, None)}


def invoice(event, at, status, collected, amount="5", charge="1", arrived=None):
    line = {"invoice_line_id": "L", "qty": "2", "amount": amount, "charges": [{"name": "TAX", "category": " c ", "amount": charge}]}
    return {"event_id": event, "event_ts": at.isoformat(), "arrived_at": arrived or at, "order_id": "O",
            "invoices": [{"invoice_id": "I", "status": status, "collected": collected, "lines": [line]}]}


def test_invoices_lines_and_charges_version_apart(spark, tables):
    folder = tables(invoice_events=[
        invoice("1", day(1), "NEW", "10"), invoice("2", day(2), "NEW", "100", amount="6", charge="2"), invoice("3", day(4), "PAID", "5", amount="6"),
        invoice("4", day(3), "OPEN", "1", amount="6", arrived=day(9))])  # late: it belongs between stored versions
    headers = invoice_events.invoices_from_events(spark, folder).orderBy("valid_from").collect()
    assert [(r.status, int(r.collected), r.total_qty, r.order_key) for r in headers] == [("NEW", 10, 2, -1), ("OPEN", 11, 2, -1), ("PAID", 16, 2, -1)]
    assert headers[0].valid_to == day(3) - dt.timedelta(milliseconds=1)
    assert [int(r.amount) for r in invoice_events.invoice_lines_from_events(spark, folder).orderBy("valid_from").collect()] == [5, 6]
    charges = invoice_events.invoice_charges_from_events(spark, folder).orderBy("valid_from").collect()
    assert [(r.charge_id, int(r.amount)) for r in charges] == [("L-TAX-c", 1), ("L-TAX-c", 2), ("L-TAX-c", 1)]


def test_parked_invoices_wait_until_their_order_arrives(spark, tables):
    row = lambda i, o, at: {"invoice_id": i, "order_id": o, "modified_at": at, "collected": Decimal(1), "total": Decimal(1), "invoice_type": "SHIPMENT"}
    folder = tables(order_events=[order("known", day(1)), order("late", day(3)), order("edge", day(3))],
                    invoice_feed=[row("1", "known", day(1, 5)), row("2", "late", day(1, 5)), row("2", "late", day(1, 5)), row("3", "never", day(2)), row("4", "edge", day(2, 28))])
    found = {tuple(r) for r in parked_invoices.parked_invoice_replay(spark, folder).collect()}
    assert found == {("2", "late", day(1, 5), day(2), day(4)), ("3", "never", day(2), day(3), None), ("4", "edge", day(2, 28), day(3), day(4))}


def test_repeated_links_and_cost_changes(spark, tables):
    link = lambda month, amount: {"record": "purchase_link", "purchase_link": {
        "document_kind": "ORDER", "original_id": "P", "original_line_id": "1", "applied_id": "Q", "applied_line_id": "1", "link_type": "T",
        "linked_amount": Decimal(amount), "discount": "Yes", "modified_at": day(month)}}
    cost = lambda month, name, status: {"record": "cost_change", "cost_change": {"extracted_at": day(month), "cost_change_id": name, "status": status}}
    folder = tables(merch_feed=[link(1, 1), link(2, 1), link(3, 2), link(8, 1), cost(1, " a", "W"), cost(1, "b", "W"), cost(8, "a ", "A"), cost(9, "a", "A")],
                    merch_master=[{"entity_key": 7, "kind": "PURCHASE_ORDER", "entity_id": "P", "valid_from": day(1), "valid_to": dt.datetime(9999, 12, 31, 23, 59, 59)}])
    links = purchasing.purchase_document_links(spark, folder).orderBy("valid_from").collect()
    assert [(r.valid_from.month, int(r.linked_amount), r.discount_flag, r.po_key, r.link_key) for r in links] == [(1, 1, "Y", 7, 1), (3, 2, "Y", 7, 1), (8, 1, "Y", 7, 1)]
    changes = purchasing.vendor_cost_changes(spark, folder).collect()
    assert {(r.cost_change_id, r.status, r.valid_from.month, r.valid_to.year) for r in changes} == {("a", "W", 1, 2022), ("a", "A", 8, 9999), ("b", "W", 1, 9999)}


def test_a_brand_order_starts_when_it_was_created(spark, tables):
    head = lambda modified: {"record": "header", "header": {"sales_id": "RET1", "created_at": day(1), "modified_at": modified, "channel": "none"}}
    rows = brand.brand_orders(spark, tables(brand_feed=[head(day(2)), head(day(8)), head(day(8))])).orderBy("valid_from").collect()
    assert [(r.txn_type, r.valid_from, r.location_id) for r in rows] == [("RETURN", day(1), "-1"), ("RETURN", day(8), "-1")]
    assert rows[0].valid_to == day(8) - dt.timedelta(seconds=1)


def test_late_charge_and_correction_with_archive(spark, tables):
    schema = read_table(spark, tables(), "order_events").schema
    events = lambda *rows: spark.createDataFrame([order("O", at, str(at.hour), charge=amount) for at, amount in rows], schema)
    first, late = events((day(1, 1, 1), "5"), (day(1, 1, 3), "5")), events((day(1, 1, 2), "7"))
    merged = orders.load_line_charges(orders.load_line_charges(None, first).checkpoint(), late, archive=first.unionByName(late))
    assert [int(r.amount) for r in merged.orderBy("valid_from").collect()] == [5, 7, 5]

    spec, columns = HistorySpec(ids=("id",), tracked=("state",)), ["id", "valid_from", "state"]
    frame = lambda *states: spark.createDataFrame([("x", day(1), s) for s in states], "id string, valid_from timestamp_ntz, state string")
    corrected = load_snapshot(load_snapshot(None, frame("Z"), spec, columns), frame("A"), spec, columns, archive=frame("Z", "A"))
    assert [r.state for r in corrected.collect()] == ["A"]
