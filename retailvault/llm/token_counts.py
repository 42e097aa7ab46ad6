"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

A huge text is never encoded at once, which would take many times its size in memory.  Its chunks
overlap, and each is encoded with offsets.  Two neighbours are spliced at a position in their
overlap where both start a token and where the text proves that no token can span it; everything
before it is counted from the left chunk, everything after it from the right one.  Where an overlap
holds no such position, it is widened until it does, up to the rest of the text.

Defined results: a null or empty text has no tokens.  Special strings inside a text count as the
tokenizer reads them by default.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from retailvault.llm.tokens import encoder, text_ids, tokenizer_path
from retailvault.sources.tables import read_table

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 400
#: A single space between two other characters starts a pretoken, whatever stands around it.
BEFORE_WORD = re.compile(r"(?<=\S)(?= \S)")


def token_starts(tokenizer: str, text: str, start: int, end: int) -> list[int]:
    """Where the tokens of ``text[start:end]`` start in the whole text, one entry for each token."""
    _, offsets = encoder(tokenizer).decode_with_offsets(text_ids(tokenizer, text[start:end]))
    return [start + a for a in offsets]


def splice_at(text: str, left: list[int], right: list[int], start: int, end: int) -> int | None:
    """The first position in ``text[start:end]`` at which both encodings can be joined."""
    common = set(left).intersection(right)
    for m in BEFORE_WORD.finditer(text, start, end):
        if m.start() > start and m.start() in common:
            return m.start()
    return None


def count_long_text(tokenizer: str, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Number of tokens of a text of any length, with a few chunks in memory at a time."""
    total, counted, start = 0, 0, 0  # tokens that start before ``counted`` are in ``total``
    end = min(len(text), chunk)
    left = token_starts(tokenizer, text, start, end)
    while end < len(text):
        wide = overlap
        while True:
            next_start = max(counted, end - wide)
            next_end = min(len(text), next_start + max(chunk, 2 * wide))
            right = token_starts(tokenizer, text, next_start, next_end)
            joint = splice_at(text, left, right, next_start, end)
            if joint is not None:
                total += sum(counted <= a < joint for a in left)
                counted, left, end = joint, right, next_end
                break
            if next_start == counted:  # the overlap is all that is left of this chunk: take a longer chunk instead
                left, end = right, next_end
                break
            wide *= 2
    return total + sum(a >= counted for a in left)


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", count: str = "n_tokens",
                 chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """The given rows with the number of tokens of ``text`` in ``count``; ``text`` itself is left out.

    ``tokenizer`` is the path of a byte-level BPE file on every worker.  Nothing is shuffled.
    """
    kept = [c for c in docs.columns if c not in (text, count)]
    frame = docs.select(*[F.col(f"`{c}`") for c in kept])
    schema = StructType([*frame.schema.fields, StructField(count, LongType())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ((t.as_py() or "") for t in batch.column(text))
            counts = [count_long_text(tokenizer, t, chunk, overlap) if len(t) > chunk else len(text_ids(tokenizer, t)) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(counts, pa.int64())], names=[*kept, count])

    return docs.select(*[F.col(f"`{c}`") for c in [*kept, text]]).mapInArrow(counted, schema)


def document_tokens(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = count_tokens(docs, tokenizer_path("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
