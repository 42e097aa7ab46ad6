"""Table maintenance jobs: backup with a count check, migration to a new schema, compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailvault.functions.ids import pad_id
from retailvault.session import scratch_path
from retailvault.sources.tables import append_partitioned, read_table


class CountMismatch(RuntimeError):
    """A copy's row count differs from its source's."""


def backup_table(df: DataFrame, dst: str) -> DataFrame:
    """Full copy to ``dst``, read back and count-checked against the source; raises on a mismatch."""
    df.write.mode("errorifexists").parquet(dst)
    copy = df.sparkSession.read.schema(df.schema).parquet(dst)
    src_n = df.count()
    dst_n = copy.count()
    if src_n != dst_n:
        raise CountMismatch(f"backup holds {dst_n} rows, source {src_n}")
    return copy


def table_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    return backup_table(read_table(spark, data_dir, "item_master"), scratch_path(spark, "item_master_backup"))


def add_column(df: DataFrame, name: str, dtype: str, after: str) -> DataFrame:
    """Add a typed NULL column right after ``after``."""
    cols = []
    for c in df.columns:
        cols.append(F.col(c))
        if c == after:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def table_migration(spark: SparkSession, data_dir: str, width: int = 5) -> DataFrame:
    """Back up the site table, then reload every version under the new schema."""
    sites = read_table(spark, data_dir, "site_master")
    work = scratch_path(spark, "site_migration")
    backup = backup_table(sites, f"{work}/backup")
    migrated = add_column(backup.withColumn("location_id", pad_id("location_id", width)), "district_key", "bigint",
                          "location_id")
    out = migrated.select("location_key", "location_id", "district_key", "location_type", "brand", "location_name",
                          "valid_from", "valid_to")
    out.write.mode("errorifexists").parquet(f"{work}/migrated")
    return spark.read.schema(out.schema).parquet(f"{work}/migrated")


def compact_table(df: DataFrame, dst: str, partition_by: list[str], cluster_by: list[str],
                  tasks: int | None = None) -> DataFrame:
    """Rewrite ``df`` partitioned by ``partition_by`` and clustered by ``cluster_by`` within files.

    Rows are range-partitioned on partition and cluster columns, so a large partition value
    spreads over several tasks (no single hot task) while each task writes few files, each
    sorted by the cluster columns (tight min/max statistics for skipping).  Read back with the
    source schema so partition columns keep their types.
    """
    n = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*partition_by, *cluster_by]
    (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
     .write.mode("errorifexists").partitionBy(*partition_by).parquet(dst))
    return df.sparkSession.read.schema(df.schema).parquet(dst).select(*df.columns)


def table_compaction(spark: SparkSession, data_dir: str, appends: int = 4) -> DataFrame:
    """The till lines as a table that grew by several appends per day, rewritten into fewer, clustered files."""
    lines = read_table(spark, data_dir, "till_lines")
    grown = scratch_path(spark, "till_lines_grown")
    for number in range(appends):
        part = F.pmod(F.xxhash64("store", "till", "sequence"), F.lit(appends)) == number
        append_partitioned(lines.filter(part).repartitionByRange("date", "store"), grown, ["date"])
    table = spark.read.schema(lines.schema).parquet(grown)
    compact = compact_table(table, scratch_path(spark, "till_lines_compacted"), ["date"], ["store", "sequence"])
    before, after = len(table.inputFiles()), len(compact.inputFiles())
    if before and after >= before:
        raise RuntimeError(f"the rewritten table has {after} files, {before} before")
    return compact


# Reference results in plain SQL (DuckDB dialect) over the raw tables, used by the tests.
REFERENCE_SQL = {
    "table_backup": "SELECT * FROM item_master",
    "table_migration": """
SELECT location_key, CASE WHEN length(trim(location_id)) >= 5 THEN trim(location_id) ELSE lpad(trim(location_id), 5, '0') END
  AS location_id, CAST(NULL AS BIGINT) AS district_key, location_type, brand, location_name, valid_from, valid_to FROM site_master
""",
    "table_compaction": "SELECT * FROM till_lines",
}
