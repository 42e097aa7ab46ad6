"""Post-load data-quality checks.

Each check yields rows of (check_name, observed, expected, passed).  A check is one
aggregate over the checked frame, so it runs as a distributed job with partial
aggregation and returns one small row per check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailvault.functions.constants import open_end

CHECK_COLUMNS = ["check_name", "observed", "expected", "passed"]


class GateError(RuntimeError):
    """Raised when a load gate rejects a frame; nothing downstream is written."""


def check_row(df_one_row: DataFrame, name: str, observed: Column, expected: Column | int = 0) -> DataFrame:
    """Shape a one-row aggregate into a check row."""
    exp = expected if isinstance(expected, Column) else F.lit(expected)
    return df_one_row.select(
        F.lit(name).alias("check_name"),
        observed.cast("long").alias("observed"),
        exp.cast("long").alias("expected"),
    ).withColumn("passed", F.col("observed") == F.col("expected"))


def check_nulls(df: DataFrame, name: str, cols: Sequence[str], mode: str = "all") -> DataFrame:
    """Rows with null keys: for a composite key, ``all`` counts rows whose every part is
    NULL and ``any`` rows with at least one NULL part."""
    parts = [F.col(c).isNull() for c in cols]
    cond = parts[0]
    for p in parts[1:]:
        cond = (cond & p) if mode == "all" else (cond | p)
    return check_row(df.agg(F.count_if(cond).alias("n")), name, F.col("n"))


def check_unique(df: DataFrame, name: str, keys: Sequence[str], current_only: bool = True, end: str = "valid_to") -> DataFrame:
    """Distinct key values (NULL parts equal) occurring in two or more (open) rows."""
    rows = df.filter(F.col(end) == open_end()) if current_only else df
    repeated = rows.groupBy(*keys).count().filter("count > 1")
    return check_row(repeated.agg(F.count(F.lit(1)).alias("n")), name, F.col("n"))


def check_counts_match(source: DataFrame, copy: DataFrame, name: str) -> DataFrame:
    """Row count of a copy against its source."""
    s = source.agg(F.count(F.lit(1)).alias("observed"))
    c = copy.agg(F.count(F.lit(1)).alias("expected"))
    return check_row(s.crossJoin(c), name, F.col("observed"), F.col("expected"))


def run_checks(checks: Sequence[DataFrame]) -> DataFrame:
    """A suite of checks as one frame of scalar pairs."""
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def gate(df: DataFrame, min_rows: int = 10, key: Sequence[str] | None = None, max_dupes: int = 10) -> DataFrame:
    """Measure a frame for a load gate: row count and number of repeated key values.

    Returns one row (rows, duplicated_ids, passed).  ``enforce_gate`` raises on it.
    """
    counts = df.agg(F.count(F.lit(1)).alias("rows"))
    if key:
        dup = df.groupBy(*key).count().filter("count > 1").agg(F.count(F.lit(1)).alias("duplicated_ids"))
    else:
        dup = df.sparkSession.range(1).select(F.lit(0).cast("long").alias("duplicated_ids"))
    out = counts.crossJoin(dup)
    passed = (F.col("rows") > 0) & (F.col("rows") >= min_rows) & (F.col("duplicated_ids") <= max_dupes)
    return out.withColumn("passed", passed)


def enforce_gate(df: DataFrame, min_rows: int = 10, key: Sequence[str] | None = None, max_dupes: int = 10) -> DataFrame:
    """Raise ``GateError`` when the gate fails; return the one-row measurement otherwise."""
    result = gate(df, min_rows, key, max_dupes)
    row = result.collect()[0]
    if not row["passed"]:
        raise GateError(f"load gate failed: rows={row['rows']} duplicated_ids={row['duplicated_ids']}")
    return result
