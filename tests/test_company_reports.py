"""Quantiles, weekly stock and the shared order table on small rows made up for these tests."""

import datetime as dt
import math
import os
import random

from retailvault.operators.quantiles import group_quantiles
from retailvault.plans.channel_sales import CHANNEL_ORDER, daily_sales, reload_source
from retailvault.plans.waiting_times import pickup_durations
from retailvault.sources.parts import read_parts

OPEN = dt.datetime(9999, 12, 31, 23, 59, 59)


def test_quantiles_equal_sorted_ranks(spark):
    pick = random.Random(3)
    groups = {"one": [2.5], "ties": [1.0] * 7 + [9.0], "many": [round(pick.uniform(0, 9), 2) for _ in range(230)]}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in [*values, None]] + [("none", None)], "g string, v double")
    got = {r.g: (r.half, r.most) for r in group_quantiles(rows, ["g"], "v", {"half": 50, "most": 90}).collect()}
    rank = lambda values, p: sorted(values)[math.ceil(len(values) * p / 100) - 1]
    assert got == {g: (rank(values, 50), rank(values, 90)) for g, values in groups.items()}


def test_missing_and_negative_durations(spark):
    at = lambda day, hour: dt.datetime(2022, 3, day, hour)
    day = dt.date(2022, 3, 1)
    status = [("a", day, "3200.050", 1, at(1, 8)), ("a", day, "3700.8000", 1, at(1, 20)), ("a", day, "3700.9000", 1, at(4, 1)),
              ("a", day, "3700.9000", 0, at(2, 1)),  # without a quantity: no pickup
              ("b", day, "3700.8000", 1, at(5, 1)), ("b", day, "3700.9000", 1, at(4, 1)),  # received after it was picked up
              ("c", day, "3700.8000", 1, at(5, 1)), ("d", day, "3700.9000", 1, at(5, 1))]
    rows = spark.createDataFrame(status * 2, "line_id string, order_date date, status string, status_qty int, status_ts timestamp_ntz")
    nodes = spark.createDataFrame([("a", "0001"), ("b", "0001"), ("c", "0001"), ("d", None)], "line_id string, ship_node string")
    assert sorted(map(tuple, pickup_durations(rows, nodes).collect()), key=str) == [("0001", 12.0, 3), ("0001", None, None)]


def test_reloading_one_source_leaves_the_others(spark, tmp_path):
    def orders(*rows):
        return spark.createDataFrame(rows, "order_id string, sale_date date, is_return boolean, location_key long, amount double")

    def files():
        return {os.path.join(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns for folder, _, names in os.walk(tmp_path / "t")
                for f in names if f.startswith("part-")}

    day, path = dt.date(2022, 5, 1), str(tmp_path / "t")
    reload_source(orders(("a", day, False, 1, 10.0), ("b", day, True, 1, 4.0)), path, "TILL")
    reload_source(orders(("a", day, None, None, None), ("c", None, False, 1, 1.0)), path, "ONLINE")
    before = files()
    reload_source(orders(("a", day, False, 1, 12.5)), path, "TILL")
    assert before.items() <= files().items()
    got = daily_sales(read_parts(spark, path)).orderBy("source").collect()
    assert [(r.source, r.location_key, r.sales, r.returns, float(r.sold), float(r.returned), float(r.net)) for r in got] == [
        ("ONLINE", -1, 1, 0, 0, 0, 0), ("TILL", 1, 1, 0, 12.5, 0, 12.5)]
    assert daily_sales(spark.createDataFrame([], CHANNEL_ORDER)).count() == 0
