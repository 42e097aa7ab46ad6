"""Which state each user was in, and when: versioned history from the ``events`` change log.

The change log carries one row per observed state (``event_type``) of a user at a
time.  The history is loaded in two batches: rows before a cutoff go into an empty
history; the rest are merged into the stored history, rebuilding only the users
they touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailvault.functions import ts_lit
from retailvault.operators.history import HistorySpec, build_history, rebuild_versions
from retailvault.operators.keys import assign_entity_keys
from retailvault.session import scratch_path
from retailvault.sources.tables import read_table, write_stage

STATE_SPEC = HistorySpec(
    ids=("user_id",),
    tracked=("state",),
    start="valid_from",
    end="valid_to",
    order=("event_id", "state"),
    gap="1 millisecond",
    collapse="unchanged",
    key="user_key",
)
ROW_COLUMNS = ["user_id", "valid_from", "event_id", "state"]
OUTPUT_COLUMNS = ["user_key", "user_id", "state", "valid_from", "valid_to"]


def state_rows(events: DataFrame) -> DataFrame:
    """Change-log rows: one per distinct (user, time, state) with its event id as tie-break."""
    rows = (
        events.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        .select("user_id", F.col("ts").alias("valid_from"), "event_id", F.col("event_type").alias("state"))
    )
    # Identical (user, time, state) rows count once; keep the smallest event id of them.
    return rows.groupBy("user_id", "valid_from", "state").agg(F.min("event_id").alias("event_id")).select(*ROW_COLUMNS)


def load_state_history(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of change-log rows into a stored state history (or start one)."""
    if target is None:
        history = build_history(batch, STATE_SPEC)
        return assign_entity_keys(history, ["user_id"], "user_key")
    return rebuild_versions(target, batch, STATE_SPEC, ROW_COLUMNS)


def customer_state_history(spark: SparkSession, data_dir: str, cutoff: str = "2024-01-16 00:00:00") -> DataFrame:
    """Two-batch load of the user state history: before ``cutoff`` into an empty table, then the rest."""
    rows = state_rows(read_table(spark, data_dir, "events"))
    first = rows.filter(F.col("valid_from") < ts_lit(cutoff))
    second = rows.filter(F.col("valid_from") >= ts_lit(cutoff))
    work = scratch_path(spark, "state_history")
    stored = write_stage(load_state_history(None, first), f"{work}/v1")
    merged = write_stage(load_state_history(stored, second), f"{work}/v2")
    return merged.select(*OUTPUT_COLUMNS)


# Reference result in plain SQL (DuckDB dialect) over the ``events`` table: the whole
# log versioned in one pass, which the two-batch load must reproduce.
CUSTOMER_STATE_HISTORY_SQL = """
WITH r AS (
  SELECT user_id, ts AS valid_from, event_type AS state, min(event_id) AS event_id
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
  GROUP BY user_id, ts, event_type
), l AS (
  SELECT *,
    lag(state) OVER (PARTITION BY user_id ORDER BY valid_from, event_id, state) AS prev,
    row_number() OVER (PARTITION BY user_id ORDER BY valid_from, event_id, state) AS rn
  FROM r
), v AS (
  SELECT * FROM l WHERE rn = 1 OR prev IS DISTINCT FROM state
), u AS (
  SELECT user_id, row_number() OVER (ORDER BY min(valid_from) >= TIMESTAMP '2024-01-16', user_id) AS user_key
  FROM r GROUP BY user_id
)
SELECT u.user_key, v.user_id, v.state, v.valid_from,
  coalesce(lead(v.valid_from) OVER (PARTITION BY v.user_id ORDER BY v.valid_from, v.event_id, v.state)
           - INTERVAL 1 MILLISECOND, TIMESTAMP '9999-12-31 23:59:59') AS valid_to
FROM v JOIN u USING (user_id)
"""


def state_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log collapsed two ways: drop rows equal to their predecessor (A,B,A keeps three),
    or keep only the first row of each distinct state (A,B,A keeps two)."""
    from retailvault.operators.history import drop_unchanged, keep_first_state

    rows = (read_table(spark, data_dir, "events")
            .filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
            .select("user_id", "ts", "event_id", F.col("event_type").alias("state")).distinct())
    order = ["ts", "event_id", "state"]
    unchanged = drop_unchanged(rows, ["user_id"], order, ["state"])
    first = keep_first_state(rows, ["user_id"], order, ["state"])
    cols = ["user_id", "ts", "event_id", "state"]
    return (unchanged.select(F.lit("drop_unchanged").alias("mode"), *cols)
            .unionByName(first.select(F.lit("first_state").alias("mode"), *cols)))


STATE_COLLAPSE_SQL = """
WITH r AS (
  SELECT DISTINCT user_id, ts, event_id, event_type AS state FROM events
  WHERE user_id IS NOT NULL AND ts IS NOT NULL
), l AS (
  SELECT *,
    lag(state) OVER (PARTITION BY user_id ORDER BY ts, event_id, state) AS prev,
    row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id, state) AS rn,
    row_number() OVER (PARTITION BY user_id, state ORDER BY ts, event_id) AS srn
  FROM r
)
SELECT 'drop_unchanged' AS mode, user_id, ts, event_id, state FROM l WHERE rn = 1 OR prev IS DISTINCT FROM state
UNION ALL
SELECT 'first_state' AS mode, user_id, ts, event_id, state FROM l WHERE srn = 1
"""

REFERENCE_SQL = {
    "customer_state_history": CUSTOMER_STATE_HISTORY_SQL,
    "state_collapse": STATE_COLLAPSE_SQL,
}
