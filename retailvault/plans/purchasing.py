"""Purchasing: links between purchasing documents, and suppliers' cost changes with their items.

Extracts repeat what they reported before; a record starts a version only if it differs from its
entity's last one.  What a later extract leaves out stays open.  Runs are merged in time order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailvault.functions.constants import ts_lit
from retailvault.functions.ids import pad_id
from retailvault.operators.history import HistorySpec, latest_by, load_in_runs
from retailvault.operators.lookups import key_map, lookup_key
from retailvault.operators.quality import check_nulls, check_unique, run_checks
from retailvault.operators.shape import apply_sql
from retailvault.plans.erp import assert_checks
from retailvault.session import scratch_path
from retailvault.sources.tables import read_table

SPLIT = "2022-07-01 00:00:00"

LINK_ID = ("document_kind", "original_id", "original_line_id", "applied_id", "applied_line_id", "link_type")
LINK_SPEC = HistorySpec(ids=LINK_ID, tracked=("linked_amount", "linked_qty", "discount_flag"), key="link_key")
#: A step in SQL that a user of the load may replace; ``{links}`` stands for the feed's records.
DISCOUNT_FLAGS = "SELECT *, CASE discount WHEN 'Yes' THEN 'Y' WHEN 'No' THEN 'N' END AS discount_flag FROM {links}"

CHANGE_SPEC = HistorySpec(ids=("cost_change_id",), tracked=("active_date", "status", "reason", "approved_by"), key="change_key")
ITEM_ID = ("cost_change_id", "vendor_id", "location_id", "item_id")
ITEM_SPEC = HistorySpec(ids=ITEM_ID, tracked=("unit_cost", "origin_country"), key="detail_key")


def record_rows(feed: DataFrame, record: str) -> DataFrame:
    """The columns of one kind of record in a feed that holds several."""
    return feed.filter(F.col(record).isNotNull()).select(f"{record}.*")


def runs(split: str) -> list[Column]:
    return [F.col("valid_from") < ts_lit(split), F.col("valid_from") >= ts_lit(split)]


def load_checked(rows: DataFrame, spec: HistorySpec, name: str, split: str, finish=None, stamped: bool = False) -> DataFrame:
    """Pick one row for each id and start (greatest tracked values), load the runs, and check ids and open versions."""
    complete = rows.dropna(subset=[*spec.ids, spec.start])
    one = latest_by(complete, [*spec.ids, spec.start], spec.tracked)
    times = [split, "2023-01-01 00:00:00"] if stamped else None
    table = load_in_runs(one, runs(split), spec, [*spec.ids, spec.start, *spec.tracked], scratch_path(one.sparkSession, name), finish, times)
    assert_checks(run_checks([check_nulls(table, "null_id", spec.ids, mode="any"), check_unique(table, "open_versions", [spec.key])]))
    return table


def purchase_document_links(spark: SparkSession, data_dir: str, split: str = SPLIT, step: str = DISCOUNT_FLAGS) -> DataFrame:
    """Versioned links between purchase orders or invoices and the documents applied to them."""
    links = apply_sql(spark, step, links=record_rows(read_table(spark, data_dir, "merch_feed"), "purchase_link"))
    rows = links.select(*LINK_ID, F.col("modified_at").alias("valid_from"), *LINK_SPEC.tracked)
    orders = key_map(read_table(spark, data_dir, "merch_master"), ["entity_id"], "entity_key", where=F.col("kind") == "PURCHASE_ORDER")

    def finish(versions: DataFrame) -> DataFrame:
        order = F.when(F.col("document_kind") == "ORDER", F.col("original_id"))
        return lookup_key(versions, orders, [order], ["entity_id"], "entity_key", out="po_key")

    table = load_checked(rows, LINK_SPEC, "purchase_links", split, finish, stamped=True)
    return table.select("link_key", *LINK_ID, "po_key", *LINK_SPEC.tracked, "valid_from", "valid_to")


def load_cost_changes(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    given = record_rows(read_table(spark, data_dir, "merch_feed"), "cost_change")
    texts = {c: F.trim(c) for c in ("cost_change_id", "status", "reason", "approved_by")}
    rows = given.withColumns(texts).select("cost_change_id", F.col("extracted_at").alias("valid_from"), *CHANGE_SPEC.tracked)
    return load_checked(rows, CHANGE_SPEC, "cost_changes", split)


def vendor_cost_changes(spark: SparkSession, data_dir: str, split: str = SPLIT) -> DataFrame:
    """Suppliers' cost changes, versioned at each extract in which they differ."""
    return load_cost_changes(spark, data_dir, split).select("change_key", "cost_change_id", *CHANGE_SPEC.tracked, "valid_from", "valid_to")


def vendor_cost_change_items(spark: SparkSession, data_dir: str, split: str = SPLIT) -> DataFrame:
    """The items and locations of cost changes with their unit cost, keyed to the changes of the same extracts."""
    changes = load_cost_changes(spark, data_dir, split).select("cost_change_id", "change_key").distinct()
    items = key_map(read_table(spark, data_dir, "item_master"), ["item_id"], "item_key", where=F.col("market") == "USA")
    sites = key_map(read_table(spark, data_dir, "site_master"), ["location_id"], "location_key")

    def finish(versions: DataFrame) -> DataFrame:
        keyed = lookup_key(versions, changes, ["cost_change_id"], ["cost_change_id"], "change_key", default=None)
        keyed = lookup_key(keyed, items, ["item_id"], ["item_id"], "item_key", default=None)
        return lookup_key(keyed, sites, ["location_id"], ["location_id"], "location_key", default=None)

    given = record_rows(read_table(spark, data_dir, "merch_feed"), "cost_item")
    texts = {c: F.trim(c) for c in ("cost_change_id", "vendor_id", "item_id", "origin_country")}
    rows = given.withColumns({**texts, "location_id": pad_id(F.trim("location_id"), 4, trim=False)})
    table = load_checked(rows.select(*ITEM_ID, F.col("extracted_at").alias("valid_from"), *ITEM_SPEC.tracked), ITEM_SPEC, "cost_items", split, finish)
    return table.select("detail_key", "change_key", "cost_change_id", "vendor_id", "location_id", "location_key", "item_id", "item_key",
                        "origin_country", "unit_cost", "valid_from", "valid_to")


# Reference results in plain SQL (DuckDB dialect) over the raw tables, used by the tests.
_OPEN = "TIMESTAMP '9999-12-31 23:59:59'"


def _history(ids: str, tracked: str, key: str) -> str:
    """Versions ``v`` of the rows ``r``: greatest tracked values for each start, then changes only."""
    greatest = ", ".join(f"{c.strip()} DESC NULLS LAST" for c in tracked.split(","))
    given = " AND ".join(f"{c.strip()} IS NOT NULL" for c in [*ids.split(","), "valid_from"])
    return f"""b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {ids}, valid_from ORDER BY {greatest}) AS bn FROM r WHERE {given}) WHERE bn = 1),
l AS (SELECT *, lag(struct_pack({tracked})) OVER (PARTITION BY {ids} ORDER BY valid_from) AS prev, row_number() OVER (PARTITION BY {ids} ORDER BY valid_from) AS n FROM b),
c AS (SELECT *, coalesce(lead(valid_from) OVER (PARTITION BY {ids} ORDER BY valid_from) - INTERVAL 1 SECOND, {_OPEN}) AS valid_to
      FROM l WHERE n = 1 OR prev IS DISTINCT FROM struct_pack({tracked})),
k AS (SELECT {ids}, row_number() OVER (ORDER BY min(valid_from) >= TIMESTAMP '2022-07-01', {ids}) AS {key} FROM b GROUP BY {ids}),
v AS (SELECT * FROM c JOIN k USING ({ids}))"""


PURCHASE_DOCUMENT_LINKS_SQL = f"""
WITH r AS (SELECT purchase_link.*, purchase_link.modified_at AS valid_from,
             CASE purchase_link.discount WHEN 'Yes' THEN 'Y' WHEN 'No' THEN 'N' END AS discount_flag FROM merch_feed WHERE purchase_link IS NOT NULL),
{_history(', '.join(LINK_ID), 'linked_amount, linked_qty, discount_flag', 'link_key')},
po AS (SELECT entity_id, max(entity_key) AS po_key FROM merch_master WHERE kind = 'PURCHASE_ORDER' AND valid_to = {_OPEN} GROUP BY 1)
SELECT link_key, {', '.join(LINK_ID)}, coalesce(po_key, -1) AS po_key, linked_amount, linked_qty, discount_flag, valid_from, valid_to
FROM v LEFT JOIN po ON document_kind = 'ORDER' AND entity_id = original_id
"""

_CHANGES = """r AS (SELECT trim(cost_change.cost_change_id, ' ') AS cost_change_id, cost_change.extracted_at AS valid_from, cost_change.active_date AS active_date,
  trim(cost_change.status, ' ') AS status, trim(cost_change.reason, ' ') AS reason, trim(cost_change.approved_by, ' ') AS approved_by
  FROM merch_feed WHERE cost_change IS NOT NULL)"""

VENDOR_COST_CHANGES_SQL = f"""
WITH {_CHANGES}, {_history('cost_change_id', 'active_date, status, reason, approved_by', 'change_key')}
SELECT change_key, cost_change_id, active_date, status, reason, approved_by, valid_from, valid_to FROM v
"""

VENDOR_COST_CHANGE_ITEMS_SQL = f"""
WITH heads AS (WITH {_CHANGES} SELECT cost_change_id, row_number() OVER (ORDER BY min(valid_from) >= TIMESTAMP '2022-07-01', cost_change_id) AS change_key
               FROM r WHERE cost_change_id IS NOT NULL AND valid_from IS NOT NULL GROUP BY 1),
r AS (SELECT trim(cost_item.cost_change_id, ' ') AS cost_change_id, trim(cost_item.vendor_id, ' ') AS vendor_id,
        CASE WHEN length(trim(cost_item.location_id, ' ')) >= 4 THEN trim(cost_item.location_id, ' ') ELSE lpad(trim(cost_item.location_id, ' '), 4, '0') END AS location_id,
        trim(cost_item.item_id, ' ') AS item_id, trim(cost_item.origin_country, ' ') AS origin_country, cost_item.unit_cost AS unit_cost,
        cost_item.extracted_at AS valid_from FROM merch_feed WHERE cost_item IS NOT NULL),
{_history(', '.join(ITEM_ID), 'unit_cost, origin_country', 'detail_key')},
i AS (SELECT item_id, max(item_key) AS item_key FROM item_master WHERE market = 'USA' AND valid_to = {_OPEN} GROUP BY 1),
s AS (SELECT location_id, max(location_key) AS location_key FROM site_master WHERE valid_to = {_OPEN} GROUP BY 1)
SELECT detail_key, change_key, cost_change_id, vendor_id, location_id, location_key, item_id, item_key, origin_country, unit_cost, valid_from, valid_to
FROM v LEFT JOIN heads USING (cost_change_id) LEFT JOIN i USING (item_id) LEFT JOIN s USING (location_id)
"""

REFERENCE_SQL = {
    "purchase_document_links": PURCHASE_DOCUMENT_LINKS_SQL,
    "vendor_cost_changes": VENDOR_COST_CHANGES_SQL,
    "vendor_cost_change_items": VENDOR_COST_CHANGE_ITEMS_SQL,
}
