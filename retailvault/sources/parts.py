"""Stored tables of which a load rewrites only the parts that it touches, such as order days.

Every load writes its parts as new folders and then logs them; readers take the newest logged folder of
each part.  The files of other parts stay as they are, nothing is deleted, and a load that fails before
its log entry is never seen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "load long, part string, greatest_key long"
#: Keeps readers from taking parts such as 20220301 for numbers.
MARK = "part-"


def load_log(spark: SparkSession, path: str) -> DataFrame:
    """One row for each part that each load wrote."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{path}/log")
    except AnalysisException:  # nothing was loaded yet
        return spark.createDataFrame([], LOG_SCHEMA)


def write_parts(rows: DataFrame, path: str, part: Column, key: str | None = None, cluster_by: Sequence[str] = ()) -> None:
    """Write ``rows``, a staged table, as the new content of the parts that they lie in (or as more of it, if all loads are read)."""
    spark = rows.sparkSession
    load = (load_log(spark, path).agg(F.max("load")).first()[0] or 0) + 1
    placed = rows.withColumn("load", F.lit(load).cast("long")).withColumn("part", F.concat(F.lit(MARK), F.coalesce(part, F.lit(""))))
    placed.repartitionByRange("part", *cluster_by).write.mode("append").partitionBy("load", "part").parquet(f"{path}/rows")
    greatest = F.max(key) if key else F.lit(None)
    placed.groupBy("load", "part").agg(greatest.cast("long").alias("greatest_key")).coalesce(1).write.mode("append").parquet(f"{path}/log")


def read_parts(spark: SparkSession, path: str, parts: Sequence[str] | None = None, all_loads: bool = False) -> DataFrame | None:
    """The current rows of a table, or of some ``parts`` of it; None before its first load.

    Only the folders in question are read.  Their names pass through the driver, one for each part (and load).
    """
    log = load_log(spark, path)
    if log.isEmpty():
        return None
    if parts is not None:
        log = log.filter(F.col("part").isin([f"{MARK}{p}" for p in parts]))
    folders = log.select("load", "part") if all_loads else log.groupBy("part").agg(F.max("load").alias("load"))
    names = [f"{r.load}/{r.part}" for r in folders.collect()]
    rows = spark.read.parquet(f"{path}/rows")
    return rows.filter(F.concat_ws("/", "load", "part").isin(names)).drop("load", "part")


def greatest_key(spark: SparkSession, path: str) -> int:
    """The greatest surrogate key that any load gave."""
    return load_log(spark, path).agg(F.max("greatest_key")).first()[0] or 0
