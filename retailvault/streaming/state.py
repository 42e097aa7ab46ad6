"""Per-micro-batch state folders that make ``foreachBatch`` merges idempotent.

``foreachBatch`` is at-least-once: after a failure Spark replays the last batch.  Each run of
a batch is an *attempt* with its own id; it reads the state committed by the latest earlier
batch, writes its tables under ``<table>/batch=<id>/attempt=<attempt>``, and finally records a
commit marker naming that attempt.  Readers follow the commit markers, so a failed attempt's
files are never read, nothing is overwritten or deleted, and a batch found already committed
is skipped.  Append-style tables (archives) are partitioned by batch id and attempt.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


class BatchStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.attempt: str | None = None

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def _list(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        p, fs = self._fs(path)
        return [s.getPath().getName() for s in fs.listStatus(p)]

    def committed(self) -> dict[int, str]:
        """Committed batches and the attempt each commit names."""
        out = {}
        for name in self._list(f"{self.root}/_commits"):
            if name.startswith("batch="):
                attempts = [a.split("=", 1)[1] for a in self._list(f"{self.root}/_commits/{name}") if a.startswith("attempt=")]
                if attempts:
                    out[int(name.split("=", 1)[1])] = sorted(attempts)[0]
        return out

    def begin(self, batch_id: int) -> bool:
        """Start an attempt of ``batch_id``; False when the batch is already committed."""
        if batch_id in self.committed():
            return False
        self.attempt = uuid.uuid4().hex
        return True

    def base(self, batch_id: int) -> tuple[int, str] | None:
        """The latest committed batch before ``batch_id`` and its attempt."""
        earlier = sorted((b, a) for b, a in self.committed().items() if b < batch_id)
        return earlier[-1] if earlier else None

    def latest(self) -> tuple[int, str] | None:
        done = sorted(self.committed().items())
        return done[-1] if done else None

    def read(self, name: str, at: tuple[int, str] | None, schema: StructType) -> DataFrame | None:
        if at is None:
            return None
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/batch={at[0]}/attempt={at[1]}")

    def write(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        path = f"{self.root}/{name}/batch={batch_id}/attempt={self.attempt}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_part(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Add this attempt's partition of an append-style table."""
        df.write.parquet(f"{self.root}/{name}/batch_id={batch_id}/attempt={self.attempt}")

    def read_parts(self, name: str, upto: int, schema: StructType) -> DataFrame:
        """Committed partitions of an append-style table before ``upto``, plus this attempt's for ``upto``."""
        path = f"{self.root}/{name}"
        if not self.exists(path):
            return self.spark.createDataFrame([], schema)
        valid = [(b, a) for b, a in self.committed().items() if b < upto] + [(upto, self.attempt)]
        valid_df = self.spark.createDataFrame(valid, StructType([StructField("batch_id", LongType()),
                                                                 StructField("attempt", StringType())]))
        full = StructType(list(schema.fields)).add("batch_id", "long").add("attempt", "string")
        df = self.spark.read.schema(full).option("basePath", path).parquet(path)
        # One row per batch: a small, bounded broadcast.
        return df.join(F.broadcast(valid_df), ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt")

    def commit(self, batch_id: int) -> None:
        self.spark.range(1).write.parquet(f"{self.root}/_commits/batch={batch_id}/attempt={self.attempt}")
