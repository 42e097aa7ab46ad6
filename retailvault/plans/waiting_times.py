"""How long pickup orders take to reach their store, and how long they then wait for the customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailvault.operators.quantiles import group_quantiles, join_figures
from retailvault.plans.events import latest_line_event
from retailvault.plans.fulfilment import _LINE_NODE_SQL, DROPPED, LINE, PICKED_UP, RECEIVED, first_time, statuses
from retailvault.session import scratch_path
from retailvault.sources.tables import read_table, write_stage


def pickup_durations(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """``store``, ``hours`` of delivery and ``days`` of waiting for every picked-up line; missing or negative durations are NULL."""
    milestones = rows.filter(F.col("status").isin(DROPPED, RECEIVED, PICKED_UP)).groupBy(*LINE).agg(
        first_time(DROPPED).alias("dropped"), first_time(RECEIVED).alias("received"), first_time(PICKED_UP).alias("picked_up"))
    stores = nodes.filter("ship_node IS NOT NULL").select("line_id", F.col("ship_node").alias("store"))
    hours = F.timestamp_diff("MICROSECOND", F.col("dropped"), F.col("received")) / F.lit(3.6e9)
    days = F.datediff(F.to_date("picked_up"), F.to_date("received"))
    return milestones.filter("picked_up IS NOT NULL").join(stores, "line_id").select(
        "store", F.when(hours >= 0, hours).alias("hours"), F.when(days >= 0, days).alias("days"))


def pickup_waiting_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: pickups, median hours of delivery, and median, ninth decile and mean of the days until the customer came."""
    nodes = latest_line_event(read_table(spark, data_dir, "order_events"))
    lines = write_stage(pickup_durations(statuses(spark, data_dir), nodes), scratch_path(spark, "pickup_durations"))
    totals = lines.groupBy("store").agg(F.count("*").alias("pickups"), F.avg("days").alias("avg_days"))
    figures = join_figures([totals, group_quantiles(lines, ["store"], "hours", {"median_hours": 50}),
                            group_quantiles(lines, ["store"], "days", {"median_days": 50, "p90_days": 90})], ["store"])
    return figures.select("store", "pickups", "median_hours", "median_days", "p90_days", "avg_days")


# Reference result in plain SQL (DuckDB dialect) over the raw tables, used by the tests.
PICKUP_WAITING_TIMES_SQL = f"""
WITH {_LINE_NODE_SQL},
m AS (SELECT line_id, order_date, min(status_ts) FILTER (WHERE status = '3200.050') AS dropped, min(status_ts) FILTER (WHERE status = '3700.8000') AS received,
        min(status_ts) FILTER (WHERE status = '3700.9000') AS picked FROM line_statuses WHERE status_qty > 0 GROUP BY 1, 2),
t AS (SELECT ship_node AS store, epoch_us(received) - epoch_us(dropped) AS us, date_diff('day', CAST(received AS DATE), CAST(picked AS DATE)) AS days
      FROM m JOIN ln USING (line_id) WHERE picked IS NOT NULL AND ship_node IS NOT NULL),
h AS (SELECT store, us, row_number() OVER (PARTITION BY store ORDER BY us) AS n, count(*) OVER (PARTITION BY store) AS total FROM t WHERE us >= 0),
d AS (SELECT store, days, row_number() OVER (PARTITION BY store ORDER BY days) AS n, count(*) OVER (PARTITION BY store) AS total FROM t WHERE days >= 0),
hq AS (SELECT store, min(us) FILTER (WHERE 2 * n >= total) / 3.6e9 AS median_hours FROM h GROUP BY 1),
dq AS (SELECT store, min(days) FILTER (WHERE 2 * n >= total) AS median_days, min(days) FILTER (WHERE 10 * n >= 9 * total) AS p90_days, avg(days) AS avg_days
       FROM d GROUP BY 1)
SELECT store, pickups, median_hours, median_days, p90_days, avg_days
FROM (SELECT store, count(*) AS pickups FROM t GROUP BY 1) LEFT JOIN hq USING (store) LEFT JOIN dq USING (store)
"""

REFERENCE_SQL = {"pickup_waiting_times": PICKUP_WAITING_TIMES_SQL}
