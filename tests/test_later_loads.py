"""Tables loaded in two batches equal those loaded at once, and a rerun changes nothing."""

import datetime as dt

import pytest

from retailvault.operators.history import HistorySpec, load_snapshot, rebuild_versions
from retailvault.plans import orders
from retailvault.sources.tables import read_table

SPLIT = "arrived_at < TIMESTAMP_NTZ '2022-07-01 00:00:00'"


def rows_of(df, *keys):
    """All rows without surrogate keys, whose numbers depend on the order of loading."""
    return sorted(map(repr, df.drop(*keys).collect()))


@pytest.mark.parametrize("load,dimension,key", [
    (orders.load_order_headers, "site_master", "order_key"), (orders.load_order_lines, "item_master", "line_key")])
def test_order_events_in_two_batches(spark, data_root, load, dimension, key):
    folder = f"{data_root}/sf0.001"
    events, keys = read_table(spark, folder, "order_events"), read_table(spark, folder, dimension)
    first = load(None, events.filter(SPLIT), keys).checkpoint()
    both = load(first, events.filter(f"NOT ({SPLIT})"), keys).checkpoint()
    assert rows_of(both, key) == rows_of(load(None, events, keys), key)
    assert rows_of(load(both, events.filter(f"NOT ({SPLIT})"), keys)) == rows_of(both)


def test_correction_and_late_row(spark):
    spec = HistorySpec(ids=("id",), tracked=("state",))
    at = lambda h: dt.datetime(2022, 1, 1, h)
    frame = lambda *rows: spark.createDataFrame([("x", at(h), s) for h, s in rows], "id string, valid_from timestamp_ntz, state string")
    columns = ["id", "valid_from", "state"]
    stored = load_snapshot(None, frame((1, "A"), (3, "A")), spec, columns)
    late = load_snapshot(stored, frame((2, "B")), spec, columns, archive=frame((1, "A"), (2, "B"), (3, "A")))
    assert sorted((r.valid_from.hour, r.state) for r in late.collect()) == [(1, "A"), (2, "B"), (3, "A")]
    corrected = rebuild_versions(stored, frame((1, "C")), spec, columns).collect()
    assert [(r.valid_from.hour, r.state) for r in corrected] == [(1, "C")]
