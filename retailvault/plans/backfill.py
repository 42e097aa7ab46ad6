"""One-off backfill of history records (order audits, holds, service cases) into a loaded table.

A backfill never touches existing rows: only records whose natural id is absent from the
table are inserted, numbered above the table's maximum key, linked to their order's key
(-1 when the order is unknown), written as the table's next state and appended to an archive.
Here the records are the order-line status audit trail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailvault.functions.constants import ts_lit
from retailvault.operators.history import insert_missing, join_ids, latest_by
from retailvault.operators.keys import assign_entity_keys
from retailvault.operators.lookups import lookup_key
from retailvault.plans.events import latest_line_event
from retailvault.session import scratch_path
from retailvault.sources.tables import read_table, write_stage

AUDIT_ID = ["line_id", "order_date", "schedule_key", "status", "status_ts"]
AUDIT_COLUMNS = ["audit_key", *AUDIT_ID, "status_qty", "inserted_at", "order_id", "order_key"]


def audit_records(statuses: DataFrame) -> DataFrame:
    """One record per natural id: the latest inserted copy."""
    return latest_by(statuses.select(*AUDIT_ID, "status_qty", "inserted_at"), AUDIT_ID, ["inserted_at", "status_qty"])


def backfill(target: DataFrame | None, records: DataFrame, ids: list[str], key: str, orders: DataFrame) -> DataFrame:
    """Insert-only merge of ``records`` into ``target``: absent ids get new keys and order keys."""
    new = records if target is None else join_ids(records, target.select(*ids), ids, "left_anti")
    keyed = assign_entity_keys(new, ids, key, existing=None if target is None else target.select(*ids, key))
    keyed = lookup_key(keyed, orders, ["order_id"], ["order_id"], "order_key")
    if target is None:
        return keyed
    return insert_missing(target, keyed.select(*target.columns), ids)


def backfill_history(spark: SparkSession, data_dir: str, loaded_before: str = "2022-07-01 00:00:00") -> DataFrame:
    """Backfill the status audit table (loaded from records inserted before ``loaded_before``) with
    every record of the feed; existing rows stay as they are and the inserted ones are archived."""
    statuses = read_table(spark, data_dir, "line_statuses")
    line_orders = latest_line_event(read_table(spark, data_dir, "order_events")).select("line_id", "order_id")
    order_keys = assign_entity_keys(line_orders.select("order_id").filter(F.col("order_id").isNotNull()).distinct(),
                                    ["order_id"], "order_key")
    records = audit_records(statuses).join(line_orders, "line_id", "left")
    work = scratch_path(spark, "audit_backfill")
    loaded = write_stage(backfill(None, records.filter(F.col("inserted_at") < ts_lit(loaded_before)), AUDIT_ID,
                                  "audit_key", order_keys).select(*AUDIT_COLUMNS), f"{work}/v1")
    table = write_stage(backfill(loaded, records, AUDIT_ID, "audit_key", order_keys).select(*AUDIT_COLUMNS), f"{work}/v2")
    inserted = join_ids(table, loaded.select(*AUDIT_ID), AUDIT_ID, "left_anti")
    inserted.withColumn("backfilled_on", F.lit(loaded_before).cast("timestamp_ntz")) \
        .write.mode("append").parquet(f"{work}/archive")
    return table


# Reference results in plain SQL (DuckDB dialect) over the raw tables, used by the tests.
BACKFILL_HISTORY_SQL = """
WITH r AS (SELECT * FROM (SELECT line_id, order_date, schedule_key, status, status_ts, status_qty, inserted_at,
             row_number() OVER (PARTITION BY line_id, order_date, schedule_key, status, status_ts
               ORDER BY inserted_at DESC, status_qty DESC NULLS LAST) AS rn FROM line_statuses) WHERE rn = 1),
ln AS (SELECT l.line_id AS line_id, arg_max_null(e."order".order_id, (try_strptime(regexp_replace(trim(e.context.event_ts), 'Z$', ''),
         ['%Y-%m-%dT%H:%M:%S.%g', '%Y-%m-%dT%H:%M:%S']), e.context.event_id)) AS order_id
       FROM order_events e, unnest(e."order".lines) AS u(l) GROUP BY 1),
ok AS (SELECT order_id, row_number() OVER (ORDER BY order_id) AS order_key FROM (SELECT DISTINCT order_id FROM ln WHERE order_id IS NOT NULL)),
j AS (SELECT r.*, ln.order_id FROM r LEFT JOIN ln USING (line_id))
SELECT row_number() OVER (ORDER BY inserted_at >= TIMESTAMP '2022-07-01', line_id NULLS FIRST, order_date NULLS FIRST,
    schedule_key NULLS FIRST, status NULLS FIRST, status_ts NULLS FIRST) AS audit_key,
  line_id, order_date, schedule_key, status, status_ts, status_qty, inserted_at, j.order_id, coalesce(ok.order_key, -1) AS order_key
FROM j LEFT JOIN ok ON ok.order_id = j.order_id
"""

REFERENCE_SQL = {"backfill_history": BACKFILL_HISTORY_SQL}
