"""Alignment of two tokenizers over the same texts.

Both token streams of a batch of documents are laid along one line of bytes, on which every document
has its own stretch, so nothing is matched across documents.  Two sorted as-of merges then find for
each token start the token of the other side that covers it; together they hold every pair of tokens
that overlap.  Where tokens of both sides end at the same byte, a group ends.

Texts are encoded piece by piece: at a single space between two words no token of either side can
span, so a piece has the tokens that it has inside its text, and a worker remembers them.

Defined results: null and empty texts have no tokens, nor have texts that one side doesn't give back
byte for byte (tokenizers may normalise).  Strings that name special tokens are plain text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from retailvault.llm.tokens import byte_of, encoder, id_bytes, tokenizer_path
from retailvault.session import scratch_path
from retailvault.sources.tables import read_table, write_stage

#: Characters of the documents that are aligned at a time, and pieces of text that a worker remembers.
SLICE, REMEMBERED = 1_000_000, 400_000
#: The id pairs of most documents, which are looked up without moving the documents' pairs.
FREQUENT = 50_000
BEFORE_WORD = re.compile(r"(?<=[^\s▁])(?= [^\s▁])")
#: Texts in which some space does not stand between two words.
UNEVEN = re.compile(r"^ | $| \s|\s |▁")
#: Pieces that both sides can encode together; others go to the tokenizers one by one.
WORD = re.compile(r"[!-~\xa1-ɏ](?:[\t-\r!-~\xa1-ɏ]*[!-~\xa1-ɏ])?")


def token_bytes(side: SentencePieceProcessor | Tokenizer) -> list[bytes]:
    """What each id stands for; special tokens of a byte-level file stand for nothing."""
    if isinstance(side, SentencePieceProcessor):
        names = [side.id_to_piece(i) for i in range(side.get_piece_size())]
        return [bytes([int(n[3:5], 16)]) if side.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    to_byte, special = byte_of(), side.get_added_tokens_decoder()
    names = [side.id_to_token(i) or "" for i in range(side.get_vocab_size())]
    return [b"" if i in special else bytes(to_byte[c] for c in n) for i, n in enumerate(names)]


class Encoders:
    """Token ids of both sides for pieces of text, each as it stands after a space."""

    def __init__(self, byte_level: str, pieces: str) -> None:
        self.a, self.b = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
        self.a.encode_special_tokens = True
        self.fast_a = encoder(byte_level)
        self.a_bytes, self.b_bytes = token_bytes(self.a), token_bytes(self.b)
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in side], np.int64) for side in (self.a_bytes, self.b_bytes))
        #: Pieces of text may only be encoded apart if no token holds a space after a word.
        self.apart = not any(re.search(r"\S ", x.decode(errors="replace")) for x in [*self.a_bytes, *self.b_bytes])
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def remember(self, piece: str) -> None:
        """The ids of one piece, or None where a side does not give the text back."""
        a, b = self.a.encode(f" {piece}", add_special_tokens=False).ids, self.b.encode(piece)  # this side adds the space itself
        same = b"".join(map(self.a_bytes.__getitem__, a)) == f" {piece}".encode() == b"".join(map(self.b_bytes.__getitem__, b))
        self.known[piece] = (id_bytes(a), id_bytes(b)) if same else None

    def remember_words(self, words: list[str]) -> None:
        """The ids of many words, encoded as one text and cut where both sides end a word."""
        text = " ".join(words)
        raw, cuts = f" {text}".encode(), []
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        for ids, names, sizes in ((self.fast_a.encode_ordinary(f" {text}"), self.a_bytes, self.a_sizes), (self.b.encode(text), self.b_bytes, self.b_sizes)):
            if b"".join(map(names.__getitem__, ids)) != raw:
                for word in words:
                    self.remember(word)
                return
            stops = 4 * (np.searchsorted(np.cumsum(sizes[ids]), ends) + 1)
            whole = id_bytes(ids)
            cuts.append([whole[i:j] for i, j in zip([0, *stops[:-1].tolist()], stops.tolist())])
        self.known.update(zip(words, zip(*cuts)))

    def split(self, text: str) -> list[str]:
        """The pieces of a text, without the space before each."""
        if not self.apart:
            return [text]
        if not UNEVEN.search(text):
            return text.split(" ")
        return [piece[1:] for piece in BEFORE_WORD.split(f" {text}")]

    def ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids of both sides, one text after the other, and the bytes of each text (0 for texts without tokens)."""
        split = [self.split(text) if text else [] for text in texts]
        pieces = list(chain.from_iterable(split))
        new = set(pieces).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = set(pieces)
        words = [p for p in new if WORD.fullmatch(p)]
        if words:
            self.remember_words(words)
        for piece in new.difference(words):
            self.remember(piece)
        found, sizes = list(map(self.known.__getitem__, pieces)), np.array([len(t.encode()) + 1 if t else 0 for t in texts], np.int64)
        if None in found:
            at = 0
            for i, n in enumerate(map(len, split)):
                if None in found[at:at + n]:
                    found[at:at + n], sizes[i] = [(b"", b"")] * n, 0
                at += n
        return np.frombuffer(b"".join([x[0] for x in found]), np.int32), np.frombuffer(b"".join([x[1] for x in found]), np.int32), sizes


@cache
def encoders(byte_level: str, pieces: str) -> Encoders:
    return Encoders(byte_level, pieces)


def overlaps(a_starts: np.ndarray, b_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of overlapping tokens, given where the tokens of both sides start on one line without gaps."""
    a = pd.DataFrame({"at": a_starts, "a": np.arange(len(a_starts))})
    b = pd.DataFrame({"at": b_starts, "b": np.arange(len(b_starts))})
    covering_b, covering_a = pd.merge_asof(a, b, on="at"), pd.merge_asof(b, a, on="at")
    inside = covering_a[a_starts[covering_a.a] < b_starts]  # pairs that start together are in both results
    return np.concatenate([covering_b.a, inside.a]), np.concatenate([covering_b.b, inside.b])


def lists(values: pa.Array, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), values)


def align(texts: list[str], both: Encoders) -> list[pa.Array]:
    """Token counts of both sides, groups and linked id pairs of each text."""
    a, b, sizes = both.ids(texts)
    text_ends = np.cumsum(sizes)
    a_ends, b_ends = np.cumsum(both.a_sizes[a]), np.cumsum(both.b_sizes[b])
    place = np.searchsorted(b_ends, a_ends)
    together = b_ends[np.minimum(place, len(b_ends) - 1)] == a_ends if len(b_ends) else np.zeros(0, bool)
    groups = pa.StructArray.from_arrays([lists(pa.array(a), np.flatnonzero(together) + 1), lists(pa.array(b), place[together] + 1)], names=["a", "b"])
    group_ends = np.searchsorted(a_ends[together], text_ends, "right")

    i, j = overlaps(a_ends - both.a_sizes[a], b_ends - both.b_sizes[b])
    text_of = np.searchsorted(text_ends, a_ends[i])
    pairs, times = np.unique((text_of * len(both.a_bytes) + a[i]) * len(both.b_bytes) + b[j], return_counts=True)
    ids, b_ids = np.divmod(pairs, len(both.b_bytes))
    text_of, a_ids = np.divmod(ids, len(both.a_bytes))
    links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (a_ids, b_ids, times)], names=["a", "b", "times"])
    count = lambda ends: pa.array(np.diff(np.searchsorted(ends, text_ends, "right"), prepend=0), pa.int64())
    return [count(a_ends), count(b_ends), lists(groups, group_ends), lists(links, np.searchsorted(text_of, np.arange(len(texts)), "right"))]


def slices(lengths: list[int]) -> Iterator[tuple[int, int]]:
    """Ranges of rows with SLICE characters or little more together."""
    start, size = 0, 0
    for i, n in enumerate(lengths):
        size += n
        if size >= SLICE:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(lengths):
        yield start, len(lengths)


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: ``n_a`` and ``n_b`` tokens, ``groups`` of ids that cover the same bytes,
    and ``links``, the distinct pairs of ids that overlap with how often they do.

    ``byte_level`` is the file of a byte-level BPE tokenizer, whose texts get a leading space; ``pieces`` that
    of a SentencePiece model, which adds the space itself.
    """
    given = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    kind = given.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = encoders(byte_level, pieces)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for start, end in slices([len(t) for t in texts]):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, end - start), *align(texts[start:end], both)],
                                                 names=["doc_id", "n_a", "n_b", "groups", "links"])

    return given.mapInArrow(run, f"doc_id {kind}, n_a long, n_b long, groups array<struct<a: array<int>, b: array<int>>>, "
                                 "links array<struct<a: int, b: int, times: int>>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many documents each pair of ids is linked, and whether no pair of the same ``a`` is in more."""
    counts = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count("*").alias("documents"))
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return counts.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best"))


def link_scores(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """For each document with links: how many have their ``a``'s greatest count, and the sum of all counts.

    The most frequent pairs make up nearly all links.  They are FREQUENT rows at most and go to every task;
    only the other links are shuffled to their counts.
    """
    frequent = counts.orderBy(F.desc("documents"), "a", "b").limit(FREQUENT)
    links = aligned.select("doc_id", F.inline("links")).join(F.broadcast(frequent), ["a", "b"], "left")
    rare = links.filter("documents IS NULL").drop("documents", "best").join(counts, ["a", "b"])
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum")]
    parts = links.filter("documents IS NOT NULL").groupBy("doc_id").agg(*sums).unionByName(rare.groupBy("doc_id").agg(*sums))
    return parts.groupBy("doc_id").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers cut each document: their groups, and how usual their links are in all documents."""
    aligned = align_tokens(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    written = F.array_join(F.transform("groups", lambda g: F.concat(F.array_join(g["a"], ","), F.lit("|"), F.array_join(g["b"], ","))), ";")
    staged = write_stage(aligned.select(
        "doc_id", "n_a", "n_b", F.size("groups").cast("long").alias("n_groups"),
        F.aggregate("links", F.lit(0).cast("long"), lambda n, x: n + x["times"]).alias("n_links"),
        F.when(F.size("groups") > 0, F.sha2(written, 256)).otherwise("").alias("groups_sha256"), "links"), scratch_path(spark, "aligned"))
    counts = write_stage(pair_counts(staged), scratch_path(spark, "pair-counts"))
    scores = link_scores(staged, counts)
    return staged.drop("links").join(scores, "doc_id", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")], "groups_sha256")
