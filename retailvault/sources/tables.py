"""Columnar table access by path or catalog name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir_or_name: str, name: str | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a Parquet path, or a catalog table name.

    Filters and column selections applied later reach the Parquet scan (pushed
    filters, pruned read schema).
    """
    if name is not None:
        return spark.read.parquet(f"{data_dir_or_name.rstrip('/')}/{name}.parquet")
    if "/" in data_dir_or_name or data_dir_or_name.endswith(".parquet"):
        return spark.read.parquet(data_dir_or_name)
    return spark.table(data_dir_or_name)


def write_stage(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists",
                cluster_by: list[str] | None = None) -> DataFrame:
    """Write a staged Parquet table to a new path (or append to one) and return a reader over it.

    Reading the written copy cuts the lineage; later steps read files, not the plan.  A
    partitioned write is first range-partitioned on the partition columns plus ``cluster_by``
    (an id), so each task writes few partition folders and a large partition value still
    spreads over several tasks.
    """
    if partition_by:
        df = df.repartitionByRange(*partition_by, *(cluster_by or []))
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Append rows to a table partitioned by ``partition_by`` (events, history archives)."""
    df.write.mode("append").partitionBy(*partition_by).parquet(path)
