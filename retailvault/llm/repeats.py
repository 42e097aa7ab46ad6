"""Byte strings of a given length that occur more than once in a corpus, removed exactly.

The positions of all texts are ranked by what follows them, as in a suffix array built by prefix
doubling: first by a short string, then by longer and longer ones.  A position leaves as soon as its
string is unique; what is still ranked together at the full length repeats.

One row for each byte and round would be many times the corpus, so a row holds a range of positions.
Of every window of ``LENGTH`` bytes, the grams of ``GRAM`` bytes in it are hashed, and the smallest
hash is the window's anchor.  Equal windows have equal anchors at equal distances, so only ranges
with the same anchor gram can hold equal windows.  A rank is the pair (``core``, ``whole``): a
fingerprint of the bytes that all windows of a range share, and one of all bytes it covers.  Spark
groups the pairs: ranges with a unique core leave, ranges with a repeated whole are found in one
piece, and the others are cut into smaller ranges, whose cores are longer.

Defined results: a null text is an empty one; matches never cross documents; rows that share an id
count as different documents.  Texts of any length are read in pieces of ``SEGMENT`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from retailvault.session import scratch_path
from retailvault.sources.tables import read_table, write_stage

LENGTH, GRAM, SEGMENT = 200, 32, 1 << 20
#: Positions in a range, round by round; at one position, core and whole are the full window.
RANGES = (32, 4, 1)
RANGE_COLUMNS = "start long, stop long, anchor long, core long, whole long"
MIX, LOW = np.uint64(0x9E3779B97F4A7C15), np.uint64((1 << 21) - 1)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from every position on."""
    words = data.astype(np.uint64)
    for step in (1, 2, 4):
        words = words[:-step] | (words[step:] << np.uint64(8 * step))
    n = len(data) - GRAM + 1
    mixed = words[:n] * MIX
    for at in range(8, GRAM, 8):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX + words[at:at + n]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * MIX
    return mixed ^ (mixed >> np.uint64(31))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if reach < width else values


def anchored_ranges(data: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """Ranges of window positions with one anchor: start, stop, anchor position and the anchor's hash.

    ``data`` holds texts one after the other, ``ends`` where each ends.
    """
    starts = np.concatenate([[0], ends[:-1]])
    long = ends - starts >= LENGTH
    first, past = starts[long], ends[long] - LENGTH + 1  # positions at which a window fits
    for low in range(0, len(data) - LENGTH + 1, SEGMENT):
        hashes = gram_hashes(data[low:low + SEGMENT + LENGTH - 1])
        keys = (hashes & ~LOW) | np.arange(len(hashes), dtype=np.uint64)  # of equal hashes, the first
        anchors = (sliding_minimum(keys, LENGTH - GRAM + 1) & LOW).astype(np.int64)
        a, b = np.searchsorted(past, low, "right"), np.searchsorted(first, low + len(anchors))
        opens, closes = np.maximum(first[a:b], low), np.minimum(past[a:b], low + len(anchors))
        if not len(opens):
            continue
        cuts = np.unique(np.concatenate([np.flatnonzero(np.diff(anchors)) + 1 + low, opens, closes]))
        start, stop = cuts[:-1], cuts[1:]
        text = np.searchsorted(opens, start, "right") - 1
        inside = (text >= 0) & (start < closes[text])
        start, stop = start[inside], stop[inside]
        anchor = anchors[start - low]
        yield np.stack([start, stop, anchor + low, hashes[anchor].view(np.int64)], 1)


def signed(fingerprint: int) -> int:
    return fingerprint - (1 << 64) if fingerprint >= 1 << 63 else fingerprint


def first_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All ranges of the given documents; positions count from the start of each document."""
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        if not len(texts) or offsets[-1] - offsets[0] < LENGTH:
            continue
        view = memoryview(texts.buffers()[2])[offsets[0]:offsets[-1]]
        ends = offsets[1:] - offsets[0]
        for found in anchored_ranges(np.frombuffer(view, np.uint8), ends):
            whole = [signed(xxh3_64_intdigest(view[a:b + LENGTH - 1])) for a, b in found[:, :2].tolist()]
            row = np.searchsorted(ends, found[:, 0], "right")
            begins = np.concatenate([[0], ends[:-1]])[row]
            columns = [found[:, i] - begins for i in range(3)] + [found[:, 3], np.array(whole, np.int64)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), *map(pa.array, columns)],
                names=["doc_id", "start", "stop", "anchor", "core", "whole"])


def cut_ranges(width: int):
    """Cut ranges at multiples of ``width`` before their anchor, so that equal windows fall into like ranges."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                text, begin = r["slice"], r["begin"]
                for step in range((r["anchor"] - r["stop"] + 1) // width, (r["anchor"] - r["start"]) // width + 1):
                    start = max(r["start"], r["anchor"] - width * step - width + 1)
                    stop = min(r["stop"], r["anchor"] - width * step + 1)
                    shared = text[r["anchor"] - width * step - begin:][:LENGTH - width + 1]
                    covered = text[start - begin:stop - begin + LENGTH - 1]
                    rows.append({
                        "doc_id": r["doc_id"], "begin": begin, "start": start, "stop": stop, "anchor": r["anchor"],
                        "settled": r["settled"], "core": signed(xxh3_64_intdigest(shared, step)),
                        "whole": signed(xxh3_64_intdigest(covered, r["anchor"] - start))})
            schema = pa.schema([("doc_id", batch.schema.field("doc_id").type), *((c, pa.int64()) for c in (
                "begin", "start", "stop", "anchor", "core", "whole")), ("settled", pa.bool_())])
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
    return run


def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes that each of a document's ranges covers."""
    for batch in batches:
        rows, ranges = [], batch.column("ranges").to_pylist()
        for doc, text, own in zip(batch.column("doc_id").to_pylist(), batch.column("text"), ranges):
            whole = (text.as_py() or "").encode()
            rows += [r | {"doc_id": doc, "begin": r["start"], "slice": whole[r["start"]:r["stop"] + LENGTH - 1]} for r in own]
        schema = pa.schema([("doc_id", batch.schema.field("doc_id").type), *((c, pa.int64()) for c in ("begin", "start", "stop", "anchor")),
                            ("settled", pa.bool_()), ("slice", pa.binary())])
        for at in range(0, len(rows), 20_000):
            yield pa.RecordBatch.from_pylist(rows[at:at + 20_000], schema=schema)


def rerank(ranges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ranges found to repeat, and those to rank again by longer strings (one for each distinct whole).

    A settled range is already known to repeat; it stays as long as others may hold windows of it.
    """
    columns = [c for c in ranges.columns if c not in ("core", "whole", "settled")]
    wholes = ranges.groupBy("core", "whole").agg(
        (F.max("settled") | (F.count("*") > 1)).alias("settled"), F.min(F.struct(*columns)).alias("one"))
    found = ranges.filter("not settled").join(wholes.filter("settled"), ["core", "whole"], "left_semi").select("doc_id", "start", "stop")
    unclear = wholes.groupBy("core").agg(F.count("*").alias("n"), F.min("settled").alias("settled")).filter("n > 1 and not settled")
    again = wholes.join(unclear, "core", "left_semi").select("one.*", "core", "whole", "settled")
    return found, again


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Ranges [start, stop) of byte positions in the documents at which a repeated window starts."""
    spark = docs.sparkSession

    def staged(frame: DataFrame) -> DataFrame:
        return write_stage(frame, scratch_path(spark, "repeats"))

    kind = docs.schema["doc_id"].dataType.simpleString()
    every = docs.mapInArrow(first_ranges, f"doc_id {kind}, {RANGE_COLUMNS}")
    repeated = every.groupBy("core").count().filter("count > 1")
    ranges = staged(every.join(repeated, "core", "left_semi").withColumn("settled", F.lit(False)))
    found, again = rerank(ranges)
    by_text = again.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop", "anchor", "settled")).alias("ranges"))
    place = "begin long, start long, stop long, anchor long"
    texts = staged(docs.join(by_text, "doc_id").mapInArrow(cut_texts, f"doc_id {kind}, {place}, settled boolean, slice binary"))
    again = texts
    for width in RANGES:
        cut = again.mapInArrow(cut_ranges(width), f"doc_id {kind}, {place}, core long, whole long, settled boolean")
        more, again = rerank(staged(cut))
        again = again.join(texts.select("doc_id", "begin", "slice"), ["doc_id", "begin"])
        found = found.unionByName(more)
    return found


def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop every byte that a repeated window covers."""
    for batch in batches:
        rows = []
        for text, own in zip(batch.column("text"), batch.column("found")):
            whole, kept, at, removed, spans = (text.as_py() or "").encode(), [], 0, 0, 0
            found = [own.values.field(i).to_pylist() for i in range(2)] if own.is_valid else [[], []]
            for start, stop in sorted(zip(*found)):
                stop += LENGTH - 1
                if start > at or not spans:
                    kept.append(whole[at:start])
                    spans, at = spans + 1, start
                removed += max(0, stop - at)
                at = max(at, stop)
            rows.append((len(whole), removed, spans, b"".join([*kept, whole[at:]])))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
        if rows:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "remaining"])


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of every document: its size, the bytes and runs removed, and the remaining bytes."""
    docs = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    found = repeated_ranges(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("found"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.join(found, "doc_id", "left").mapInArrow(
        remove_spans, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, remaining binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, removed bytes and a digest of what remains, for every document."""
    left = remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("remaining", 256).alias("kept_sha256"))
