"""Packing documents into training sequences of fixed length.

Each task packs its documents as they come, with a fixed number of open windows.  A document goes
into the open window that it fills best; where none has room, the fullest window is topped up with
the document's head and closed.  Closed windows are therefore full.  What a task leaves open is at
most ``open_windows`` windows; those of ``fan_in`` tasks are packed together in the next pass, until
one task is left, which joins the rest.  Only these leftovers ever leave the task that read them.

Defined results: a null or empty text still has its end token.  The last few tokens of the corpus
make sequences whose lengths are powers of two, which need no padding.  No rows give no sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailvault.llm.tokens import id_bytes, tokenizer_path, word_ids
from retailvault.session import scratch_path
from retailvault.sources.tables import read_table

WINDOW = 4096
OPEN_WINDOWS = 32
FAN_IN = 32
PIECE = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"


class Packer:
    """Open windows of one task.  A piece is (document, start, ids, tokens of the document)."""

    def __init__(self, window: int, open_windows: int, first_id: int) -> None:
        self.window, self.most, self.next_id = window, open_windows, first_id
        self.open: list[tuple[int, list]] = []  # free tokens and pieces
        self.placed: list[tuple] = []

    def close(self, pieces: list) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.placed.append((doc, start, len(ids) // 4, zlib.crc32(ids), total, self.next_id, offset, None))
            offset += len(ids) // 4
        self.next_id += 1

    def add(self, doc, start: int, ids: bytes, total: int) -> None:
        ids = memoryview(ids)  # cut without copying
        while ids:
            n = len(ids) // 4
            fitting = [i for i, (free, _) in enumerate(self.open) if free >= n]
            if n >= self.window:
                head, pieces = self.window, []
            elif fitting:
                free, pieces = self.open.pop(min(fitting, key=lambda i: self.open[i][0]))
                head = n
            elif len(self.open) < self.most:
                free, pieces, head = self.window, [], n
            else:
                free, pieces = self.open.pop(min(range(len(self.open)), key=lambda i: self.open[i][0]))
                head = free
            pieces.append((doc, start, ids[:4 * head], total))
            if n >= self.window or free == head:
                self.close(pieces)
            else:
                self.open.append((free - head, pieces))
            start, ids = start + head, ids[4 * head:]

    def finish(self) -> None:
        """Join what is open into full windows, and the rest into windows of 2^k tokens."""
        rest = [p for _, pieces in self.open for p in pieces]
        left = sum(len(p[2]) // 4 for p in rest)
        self.open, pieces, free = [], [], 0
        for doc, start, ids, total in rest:
            while ids:
                free = free or (self.window if left >= self.window else 1 << left.bit_length() - 1)
                head = min(free, len(ids) // 4)
                pieces.append((doc, start, ids[:4 * head], total))
                start, ids, free, left = start + head, ids[4 * head:], free - head, left - head
                if not free:
                    self.close(pieces)
                    pieces = []

    def rows(self) -> list[tuple]:
        """Pieces placed since the last call."""
        placed, self.placed = self.placed, []
        return placed

    def leftovers(self) -> list[tuple]:
        return [(doc, start, len(ids) // 4, None, total, None, None, bytes(ids)) for _, ps in self.open for doc, start, ids, total in ps]


def pack_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", end_id: int = 2,
                   window: int = WINDOW, open_windows: int = OPEN_WINDOWS, fan_in: int = FAN_IN) -> DataFrame:
    """Where every document's tokens lie: one row for each piece, with its sequence and offset there.

    ``tokenizer`` is the path of a vocabulary that drops white space; ``end_id`` follows every text.
    """
    spark, end = docs.sparkSession, id_bytes([end_id])
    ids = docs.select(F.col(f"`{doc_id}`").alias("doc_id"))
    schema = f"doc_id {ids.schema[0].dataType.simpleString()}, {PIECE}"
    to_arrow = pa.schema([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()),
                          ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])

    def packed(level: int, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            packer = Packer(window, open_windows, (level << 58) + (TaskContext.get().partitionId() << 32))
            kind = pa.int64()

            def batch_of(rows: list[tuple]) -> pa.RecordBatch:
                columns = list(zip(*rows)) or [()] * 8
                return pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], kind), *(pa.array(c, f.type) for c, f in zip(columns[1:], to_arrow))],
                    names=["doc_id", *to_arrow.names])

            for batch in batches:
                kind = batch.column("doc_id").type
                if level:
                    for r in batch.to_pylist():
                        packer.add(r["doc_id"], r["start"], r["ids"], r["doc_tokens"])
                else:
                    for doc, text_ in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                        tokens = word_ids(tokenizer, text_.as_py() or "") + end
                        packer.add(doc, 0, tokens, len(tokens) // 4)
                yield batch_of(packer.rows())
            if last:
                packer.finish()
            yield batch_of(packer.rows() + packer.leftovers())
        return run

    def written(frame: DataFrame) -> DataFrame:
        path = scratch_path(spark, "packing")
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    level, step = 0, written(source.mapInArrow(packed(0, False), schema).withColumn("task", F.spark_partition_id()))
    tasks = (step.agg(F.max("task")).first()[0] or 0) + 1
    done = step.filter("ids is null")
    while True:
        level, tasks = level + 1, -(-tasks // fan_in)
        open_pieces = step.filter("ids is not null").withColumn("task", F.floor(F.col("task") / fan_in).cast("int"))
        together = open_pieces.repartition(tasks, "task") if tasks > 1 else open_pieces.coalesce(1)
        packed_again = together.sortWithinPartitions("task", "doc_id", "start").drop("task").mapInArrow(packed(level, tasks == 1), schema)
        step = written(packed_again.withColumn("task", F.spark_partition_id()))
        done = done.unionByName(step.filter("ids is null"))
        if tasks == 1:
            return done.drop("ids", "task")


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
