"""Small hand-built cases for the operators' edge rules.  All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retailvault.functions.ids import canonical_id, pad_id
from retailvault.functions.numbers import signed_scaled
from retailvault.operators.changes import detect_changes, detect_newer_changes
from retailvault.operators.history import (HistorySpec, build_history, drop_unchanged, keep_first_state,
                                           rebuild_versions, scd2_merge)
from retailvault.operators.keys import assign_entity_keys, consecutive_numbers
from retailvault.operators.lookups import key_map, lookup_key
from retailvault.operators.quality import GateError, check_nulls, enforce_gate

OPEN = dt.datetime(9999, 12, 31, 23, 59, 59)
HIST = "id string, amount int, valid_from timestamp_ntz, valid_to timestamp_ntz"


def ts(h, m=0, s=0, day=1):
    return dt.datetime(2022, 1, day, h, m, s)


def test_merge_closes_open_row_one_gap_before_new_start(spark):
    target = spark.createDataFrame([("k", 1, ts(10), OPEN)], HIST)
    staged = spark.createDataFrame([("k", 2, ts(11), OPEN)], HIST)
    out = sorted(scd2_merge(target, staged, ["id"]).collect(), key=lambda r: r.valid_from)
    assert [(r.amount, r.valid_to) for r in out] == [(1, ts(10, 59, 59)), (2, OPEN)]


def test_merge_replay_changes_nothing_and_correction_keeps_one_version(spark):
    target = spark.createDataFrame([("k", 1, ts(10), OPEN)], HIST)
    staged = spark.createDataFrame([("k", 2, ts(11), OPEN)], HIST)
    once = scd2_merge(target, staged, ["id"])
    twice = scd2_merge(once, staged, ["id"])
    assert sorted(once.collect()) == sorted(twice.collect())
    corrected = spark.createDataFrame([("k", 3, ts(11), OPEN)], HIST)
    fixed = scd2_merge(once, corrected, ["id"]).filter(F.col("valid_from") == F.lit(ts(11)))
    assert [r.amount for r in fixed.collect()] == [3]


STATES = "id string, valid_from timestamp_ntz, state string"


def test_state_collapse_modes(spark):
    rows = spark.createDataFrame([("u", ts(1), "A"), ("u", ts(2), "B"), ("u", ts(3), "A")], STATES)
    assert drop_unchanged(rows, ["id"], ["valid_from"], ["state"]).count() == 3
    assert keep_first_state(rows, ["id"], ["valid_from"], ["state"]).count() == 2


def test_struct_comparison_is_column_wise_and_null_differs_from_blank(spark):
    target = spark.createDataFrame([("k", "ab", "c", OPEN), ("n", None, "x", OPEN)],
                                   "id string, a string, b string, valid_to timestamp_ntz")
    batch = spark.createDataFrame([("k", "a", "bc"), ("n", "", "x")], "id string, a string, b string")
    assert detect_changes(batch, target, ["id"], ["a", "b"]).count() == 2


def test_newer_change_needs_a_later_start(spark):
    current = spark.createDataFrame([("k", "A", ts(5))], "id string, s string, valid_from timestamp_ntz")
    batch = spark.createDataFrame([("k", "B", ts(5)), ("k", "B", ts(4)), ("k", "B", ts(6))],
                                  "id string, s string, valid_from timestamp_ntz")
    out = detect_newer_changes(batch, current, ["id"], ["s"], "valid_from").collect()
    assert [r.valid_from for r in out] == [ts(6)]


def test_late_row_lands_between_stored_versions(spark):
    spec = HistorySpec(ids=("id",), tracked=("state",), gap="1 second")
    stored = build_history(spark.createDataFrame([("e", ts(1), "A"), ("e", ts(5), "C")], STATES), spec)
    late = spark.createDataFrame([("e", ts(3), "B")], STATES)
    out = sorted(rebuild_versions(stored, late, spec, ["id", "valid_from", "state"]).collect(), key=lambda r: r.valid_from)
    assert [r.state for r in out] == ["A", "B", "C"]
    assert [r.valid_to for r in out] == [ts(2, 59, 59), ts(4, 59, 59), OPEN]


def test_new_entity_keys_continue_above_the_maximum(spark):
    existing = spark.createDataFrame([("z", 10)], "id string, key long")
    rows = spark.createDataFrame([("b",), ("a",), ("a",), ("z",)], "id string")
    out = {(r.id, r.key) for r in assign_entity_keys(rows, ["id"], "key", existing=existing).collect()}
    assert out == {("a", 11), ("b", 12), ("z", 10)}


def test_consecutive_numbers_equal_a_global_rank(spark):
    df = spark.range(0, 5000, 1, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("v"))
    out = consecutive_numbers(df, ["v"], "n", base=100).collect()
    assert sorted((r.v, r.n) for r in out) == [(v, v + 101) for v in range(5000)]


def test_forward_fill(spark):
    from pyspark.sql import Window

    rows = spark.createDataFrame([("o", 1, "x"), ("o", 2, None), ("o", 3, "y"), ("o", 4, None)], "o string, t int, m string")
    w = Window.partitionBy("o").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    out = rows.select("t", F.last("m", ignorenulls=True).over(w).alias("f")).orderBy("t").collect()
    assert [r.f for r in out] == ["x", "x", "y", "y"]


def test_lookup_uses_current_rows_and_unknown_gets_minus_one(spark):
    dim = spark.createDataFrame([("i1", 5, ts(1)), ("i1", 5, OPEN)], "item_id string, item_key long, valid_to timestamp_ntz")
    facts = spark.createDataFrame([("i1",), ("nope",)], "item_id string")
    out = {(r.item_id, r.item_key) for r in lookup_key(facts, key_map(dim, ["item_id"], "item_key"), ["item_id"],
                                                       ["item_id"], "item_key").collect()}
    assert out == {("i1", 5), ("nope", -1)}


TXN = "transaction_id string, txn_type string, txn_at timestamp_ntz, void_of string"
VERS = "transaction_id string, txn_type string, status string, valid_from timestamp_ntz, valid_to timestamp_ntz"


def test_pad_and_canonical_ids(spark):
    df = spark.createDataFrame([("7",), ("12345",), ("0007",), ("000",), ("A01",)], "v string")
    out = df.select("v", pad_id("v").alias("p"), canonical_id("v").alias("c")).collect()
    assert {(r.v, r.p, r.c) for r in out} == {("7", "0007", "7"), ("12345", "12345", "12345"), ("0007", "0007", "7"),
                                              ("000", "0000", "0"), ("A01", "0A01", "A01")}


def test_signed_scaled_negates_unless_p(spark):
    df = spark.createDataFrame([("125000", "P"), ("125000", "N"), ("125000", None), ("", "P")], "v string, s string")
    out = [r.x for r in df.select(signed_scaled("v", "s").alias("x")).collect()]
    assert out == [Decimal("12.5000"), Decimal("-12.5000"), Decimal("-12.5000"), None]


def test_explode_drops_and_outer_keeps_childless(spark):
    df = spark.createDataFrame([("a", [])], "k string, xs array<string>")
    assert df.select(F.explode("xs")).count() == 0
    assert [r.x for r in df.select(F.explode_outer("xs").alias("x")).collect()] == [None]


STATUS = ("line_id string, order_date date, document_type string, status string, status_qty int, "
          "status_ts timestamp_ntz, inserted_at timestamp_ntz")
SUPPLY = ("location_id string, capacity_type string, start_date date, end_date date, capacity decimal(14,2), "
          "pickup_rate decimal(14,2)")


def test_composite_null_check_modes(spark):
    df = spark.createDataFrame([(None, "x")], "a string, b string")
    assert check_nulls(df, "all", ["a", "b"], "all").collect()[0].passed
    assert not check_nulls(df, "any", ["a", "b"], "any").collect()[0].passed


def test_gate_raises_on_tiny_frame(spark):
    with pytest.raises(GateError):
        enforce_gate(spark.range(3), min_rows=10)


def test_shape_helpers(spark):
    from retailvault.operators import shape

    nested = spark.createDataFrame([(("x", 1),)], "o struct<a string, b int>")
    flat = shape.flatten_paths(nested, {"a": "o.a", "missing": "o.zzz"}, {"missing": "int"})
    assert flat.dtypes == [("a", "string"), ("missing", "int")] and flat.collect()[0].missing is None
    mapped = shape.map_columns(nested.select("o.*"), {"id": "a", "n": "b", "gone": "nope"}, {"source": "OMS"},
                               run_ts="2022-01-01 00:00:00")
    assert set(mapped.columns) == {"id", "n", "gone", "source", "valid_to", "inserted_at", "updated_at"}
    a = spark.createDataFrame([("k", ts(1), "old")], "k string, t timestamp_ntz, v string")
    b = spark.createDataFrame([("k", ts(2), "new"), ("m", ts(1), "only_b")], "k string, t timestamp_ntz, v string")
    assert {(r.k, r.v) for r in shape.prefer_newer(a, b, ["k"], "t", ["v"]).collect()} == {("k", "new"), ("m", "only_b")}
    prim = spark.createDataFrame([("k", " ", "p")], "k string, c1 string, c2 string")
    sec = spark.createDataFrame([("k", "s1", "s2")], "k string, c1 string, c2 string")
    assert [(r.c1, r.c2) for r in shape.fill_from(prim, sec, ["k"], ["c1", "c2"]).collect()] == [("s1", "p")]
    attrs = spark.createDataFrame([("s", "A", "1"), ("s", "B", "2")], "s string, n string, v string")
    wide = shape.pivot_attributes(attrs, ["s"], "n", "v", ["A", "B"]).collect()[0]
    assert (wide.A, wide.B) == ("1", "2")


def test_rebuild_with_null_id_part_is_idempotent(spark):
    spec = HistorySpec(ids=("a", "b"), tracked=("state",), gap="1 second", key="k")
    rows = spark.createDataFrame([(None, "x", ts(1), "A"), (None, "x", ts(2), "B")],
                                 "a string, b string, valid_from timestamp_ntz, state string")
    from retailvault.operators.history import load_snapshot

    once = load_snapshot(None, rows, spec, ["a", "b", "valid_from", "state"])
    twice = load_snapshot(once, rows, spec, ["a", "b", "valid_from", "state"])
    assert sorted(once.collect()) == sorted(twice.collect()) and twice.count() == 2


@pytest.mark.parametrize("collapse", ["unchanged", "first_state", "none"])
def test_skew_safe_build_equals_plain_build(spark, collapse):
    from retailvault.operators.history import build_history_skew_safe

    spec = HistorySpec(ids=("id",), tracked=("state",), order=("n",), gap="1 second", collapse=collapse)
    # Made-up change log: one entity spans many days with repeats and same-time ties; a second is small.
    df = spark.range(0, 400).select(
        F.when(F.col("id") % 10 == 0, F.lit("small")).otherwise(F.lit("hot")).alias("id"),
        (F.lit(dt.datetime(2022, 1, 1)) + F.expr("make_dt_interval(0, 0, 0, 0)") +
         (F.col("id") * 5400).cast("int") * F.expr("INTERVAL 1 SECOND")).cast("timestamp_ntz").alias("valid_from"),
        (F.col("id") % 3).alias("n"),
        F.element_at(F.array(F.lit("A"), F.lit("A"), F.lit("B"), F.lit(None)), ((F.col("id") * 7) % 4 + 1).cast("int")).alias("state"),
    )
    df = df.unionByName(df.limit(5).withColumn("n", F.lit(9)))
    plain = build_history(df, spec)
    safe = build_history_skew_safe(df, spec)
    assert sorted(plain.collect()) == sorted(safe.select(*plain.columns).collect())


def test_event_log_has_one_file_for_a_small_folder(spark, sf, tmp_path):
    from retailvault.plans.orders import event_log_append

    one = spark.read.parquet(f"{sf}/order_events.parquet").limit(1).drop("arrival_hour")
    copies = one.crossJoin(spark.range(800)).selectExpr("*", "id % 3 AS arrival_hour").drop("id")  # repeated for the test
    copies.repartition(8).write.option("maxRecordsPerFile", 100).parquet(f"{tmp_path}/order_events.parquet")
    with_small_splits = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", str(1 << 28))  # one task for each file
    try:
        back = event_log_append(spark, str(tmp_path))
        assert back.count() == 800 and len(back.inputFiles()) == 3
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", with_small_splits)
