"""Currency rates: date-interval history per pair, and daily rates in both directions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailvault.functions.constants import OPEN_END_DATE, ts_lit
from retailvault.functions.times import parse_time
from retailvault.operators.history import close_intervals
from retailvault.session import scratch_path
from retailvault.sources.tables import read_table, write_stage

BASE = "USD"


def rate_value(c):
    return F.trim(F.col(c)).try_cast("decimal(15,8)")


def latest_per(df: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """Per key, the values of the greatest ``order`` (one aggregate, no sort of the whole table)."""
    agg = df.groupBy(*keys).agg(F.max(F.struct(*order, *cols)).alias("_rv_l"))
    return agg.select(*keys, *[F.col(f"_rv_l.{c}").alias(c) for c in cols])


def rate_intervals(df: DataFrame, pair: list[str], start: str, end: str, gap_days: int) -> DataFrame:
    """Each rate ends at the next start of its pair (minus ``gap_days``); the last is open."""
    return close_intervals(df, pair, start, end, gap=f"{gap_days} days" if gap_days else None,
                           open_value=F.lit(OPEN_END_DATE).cast("date"))


def upsert_on_start(target: DataFrame | None, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert rows on (pair, start): incoming rows replace matching ones, others are kept."""
    if target is None:
        return rows
    return target.join(rows.select(*keys), keys, "left_anti").unionByName(rows)


def exchange_rate_history(spark: SparkSession, data_dir: str, split: str = "2022-07-01 00:00:00") -> DataFrame:
    """Rates as date intervals per pair: quotes loaded before ``split``, then the later ones merged into their table."""
    quotes = read_table(spark, data_dir, "rate_quotes").distinct()
    rates = quotes.select(F.lit(BASE).alias("from_currency"), F.col("currency").alias("to_currency"),
                          rate_value("rate").alias("rate"),
                          parse_time("file_date", "yyyyMMdd").cast("date").alias("start_date"), "loaded_at")
    rates = rates.filter(F.col("rate").isNotNull())
    pair = ["from_currency", "to_currency"]
    start, early = [*pair, "start_date"], F.col("loaded_at") < ts_lit(split)
    first, later = (latest_per(rates.filter(batch), start, ["loaded_at"], ["rate"]) for batch in (early, ~early))
    work = scratch_path(spark, "rate_history")
    stored = write_stage(upsert_on_start(None, first, start), f"{work}/first")
    merged = write_stage(upsert_on_start(stored, later, start), f"{work}/rates")
    out = rate_intervals(merged, pair, "start_date", "end_date", 0)
    return out.select(F.lit("SPOT").alias("rate_type"), *pair, "rate", "start_date", "end_date")


def add_inverse_pairs(quotes: DataFrame, base: str = BASE) -> DataFrame:
    """Each quote in both directions: base to currency at the rate, back at the supplied inverse."""
    both = quotes.select(
        "currency", "file_date", "loaded_at",
        F.inline(F.array(
            F.struct(F.lit(base).alias("from_currency"), F.col("currency").alias("to_currency"),
                     rate_value("rate").alias("rate")),
            F.struct(F.col("currency").alias("from_currency"), F.lit(base).alias("to_currency"),
                     rate_value("inverse_rate").alias("rate")),
        )))
    return both.filter(F.col("rate").isNotNull() & (F.col("currency") != base))


def daily_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    quotes = read_table(spark, data_dir, "rate_quotes").distinct()
    pairs = add_inverse_pairs(quotes).withColumn(
        "effective_date", F.date_sub(parse_time("file_date", "yyyyMMdd").cast("date"), 1))
    pair = ["from_currency", "to_currency"]
    latest = latest_per(pairs, [*pair, "effective_date"], ["loaded_at"], ["rate"])
    out = rate_intervals(latest, pair, "effective_date", "end_date", 1)
    return out.select(*pair, "rate", "effective_date", "end_date")


# Reference results in plain SQL (DuckDB dialect) over the raw tables, used by the tests.
EXCHANGE_RATE_HISTORY_SQL = """
WITH r AS (SELECT 'USD' AS from_currency, currency AS to_currency, TRY_CAST(trim(rate) AS DECIMAL(15,8)) AS rate,
             CAST(strptime(file_date, '%Y%m%d') AS DATE) AS start_date, loaded_at FROM (SELECT DISTINCT * FROM rate_quotes)),
k AS (SELECT from_currency, to_currency, start_date, arg_max(rate, (loaded_at, rate)) AS rate FROM r WHERE rate IS NOT NULL GROUP BY 1, 2, 3)
SELECT 'SPOT' AS rate_type, from_currency, to_currency, rate, start_date,
  coalesce(lead(start_date) OVER (PARTITION BY from_currency, to_currency ORDER BY start_date), DATE '9999-12-31') AS end_date
FROM k
"""

DAILY_EXCHANGE_RATES_SQL = """
WITH q AS (SELECT DISTINCT * FROM rate_quotes WHERE currency <> 'USD'),
r AS (SELECT 'USD' AS from_currency, currency AS to_currency, TRY_CAST(trim(rate) AS DECIMAL(15,8)) AS rate, file_date, loaded_at FROM q
      UNION ALL
      SELECT currency, 'USD', TRY_CAST(trim(inverse_rate) AS DECIMAL(15,8)), file_date, loaded_at FROM q),
k AS (SELECT from_currency, to_currency, CAST(strptime(file_date, '%Y%m%d') AS DATE) - 1 AS effective_date,
        arg_max(rate, (loaded_at, rate)) AS rate FROM r WHERE rate IS NOT NULL GROUP BY 1, 2, 3)
SELECT from_currency, to_currency, rate, effective_date,
  coalesce(lead(effective_date) OVER (PARTITION BY from_currency, to_currency ORDER BY effective_date) - 1, DATE '9999-12-31') AS end_date
FROM k
"""

REFERENCE_SQL = {
    "exchange_rate_history": EXCHANGE_RATE_HISTORY_SQL,
    "daily_exchange_rates": DAILY_EXCHANGE_RATES_SQL,
}
