"""Quality classifier: gradient-boosted trees over statistics of a document's text.

Training looks only at labelled documents, at most ``TRAINING_ROWS`` of them, chosen by a hash of
their ids; their statistics are a few numbers each and fit on the driver whatever the corpus holds.
Values are sorted into bins once, so a tree grows from histograms.  The finished trees are flattened
into arrays, through which numpy walks all rows of a batch at once.

Defined results: a null or empty text gets the score of its statistics (all zero).  Labels that are
null don't count.  Without labels, or with one class only, every score is the share of label 1
(0.5 without any).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from retailvault.sources.tables import read_table

TRAINING_ROWS = 40_000
TREES, DEPTH, RATE, BINS, RIDGE = 80, 4, 0.2, 64, 1.0

STATISTICS = (
    "log_chars", "log_words", "word_length", "distinct_words", "top_word", "repeated_neighbours", "capitals", "digits",
    "symbols", "pipes", "spaces", "lines_per_word", "distinct_lines", "sentence_ends", "odd_word_ends", "long_words")
UPPER, DIGIT, SYMBOL, BREAK = (np.zeros(256, bool) for _ in range(4))
UPPER[65:91], DIGIT[48:58], BREAK[[10, 13]] = True, True, True
SYMBOL[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"-()?"]] = True


def statistics(text: str | None) -> tuple[float, ...]:
    """A document's statistics, in the order of STATISTICS; shares unless named otherwise."""
    if not text or text.isspace():
        return (0.0,) * len(STATISTICS)
    raw = np.frombuffer(text.encode(), np.uint8)
    bytes_ = np.bincount(raw, minlength=256)
    words, lines = text.split(), text.split("\n")
    counts, n, size = Counter(words), len(words), len(raw)
    solid = size - bytes_[32] - bytes_[10]
    ends = Counter(map(last_character, words))
    sentence = ends["."] + ends["?"]
    return (
        float(np.log1p(size)), float(np.log1p(n)), solid / n, len(counts) / n, counts.most_common(1)[0][1] / n,
        sum(map(str.__eq__, words, words[1:])) / n, bytes_[UPPER].sum() / solid, bytes_[DIGIT].sum() / solid,
        bytes_[SYMBOL].sum() / solid, bytes_[124] / n, bytes_[32] / size, len(lines) / n, len(set(lines)) / len(lines),
        sentence / n, sum(v for c, v in ends.items() if not c.isalnum()) / n - sentence / n,
        sum(v for w, v in counts.items() if len(w) > 20) / n)


def last_character(word: str) -> str:
    return word[-1]


@dataclass
class Trees:
    """Trees as arrays: node i of a tree has the children 2i + 1 and 2i + 2; a feature of -1 marks a leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                f = feature[node]
                node = np.where(f < 0, node, 2 * node + 1 + (rows[every, f] > threshold[node]))
            total += value[node]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Trees for the logistic loss, each split chosen from histograms of gradients."""
    size = 2 ** (DEPTH + 1) - 1
    share = float(labels.mean()) if len(labels) else 0.5
    trees = Trees(np.full((0, size), -1), np.zeros((0, size)), np.zeros((0, size)), 0.0)
    if share in (0.0, 1.0) or not len(labels):
        trees.start = float(np.log((share + 1e-6) / (1 - share + 1e-6)))
        return trees
    trees.start = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in rows.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, rows.T)], 1)
    total, made = np.full(len(labels), trees.start), []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = labels - p, p * (1 - p)
        feature, threshold, value = np.full(size, -1), np.zeros(size), np.zeros(size)
        members = {0: np.arange(len(labels))}
        for node in range(size):
            if node not in members:
                continue
            own = members.pop(node)
            g, w = gradient[own], weight[own]
            value[node] = RATE * g.sum() / (w.sum() + RIDGE)
            best, split = 1e-3, None
            if node < size // 2 and len(own) > 20:
                for f, e in enumerate(edges):
                    left_g = np.cumsum(np.bincount(binned[own, f], g, len(e) + 1))[:-1]
                    left_w = np.cumsum(np.bincount(binned[own, f], w, len(e) + 1))[:-1]
                    if len(left_g):
                        right_g, right_w = g.sum() - left_g, w.sum() - left_w
                        gain = left_g**2 / (left_w + RIDGE) + right_g**2 / (right_w + RIDGE) - g.sum() ** 2 / (w.sum() + RIDGE)
                        gain[(left_w < 0.5) | (right_w < 0.5)] = 0
                        if gain.max() > best:
                            best, split = gain.max(), (f, int(gain.argmax()))
            if split:
                feature[node], threshold[node] = split[0], edges[split[0]][split[1]]
                right = binned[own, split[0]] > split[1]
                members |= {2 * node + 1: own[~right], 2 * node + 2: own[right]}
            else:
                total[own] += value[node]
        made.append((feature, threshold, value))
    trees.feature, trees.threshold, trees.value = (np.stack(x) for x in zip(*made))
    return trees


def with_scores(docs: DataFrame, trees: Trees | None, text: str = "text", score: str = "score", keep_text: bool = True) -> DataFrame:
    """The given rows with their score, or with their statistics where there are no trees yet.  No shuffle."""
    kept = [c for c in docs.columns if c != score and (keep_text or c != text)]
    added = [score] if trees else list(STATISTICS)
    frame = docs.select(*[F.col(f"`{c}`") for c in kept])
    schema = StructType([*frame.schema.fields, *(StructField(c, DoubleType()) for c in added)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([statistics(t.as_py()) for t in batch.column(text)]).reshape(-1, len(STATISTICS))
            columns = [trees.scores(found)] if trees else list(found.T)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *(pa.array(c) for c in columns)], names=[*kept, *added])

    return docs.select(*[F.col(f"`{c}`") for c in dict.fromkeys([*kept, text])]).mapInArrow(run, schema)


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> Trees:
    """Fit trees to the labelled documents (columns ``doc_id`` and ``quality`` of ``labels``), at most ``limit`` of them."""
    known = labels.filter("quality is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit)
    # At most ``limit`` short rows are sent to the texts, which stay where they are.
    found = with_scores(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), None, keep_text=False)
    rows = found.select("label", *STATISTICS).toPandas().to_numpy(np.float64)
    rows = rows[np.lexsort(rows.T)]  # Spark's order varies from run to run
    return fit(rows[:, 1:], rows[:, 0])


def held_out() -> F.Column:
    """A third of all documents, by a checksum of their ids, from which nothing is learnt."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    trees = train(docs, read_table(spark, data_dir, "labels").filter(~held_out()))
    scored = with_scores(docs, trees, keep_text=False)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score is at least 0.5, with all their columns."""
    trees = train(docs, labels.filter(~held_out()))
    score = next(c for c in ("score", *(f"score_{i}" for i in range(len(docs.columns)))) if c not in docs.columns)
    return with_scores(docs, trees, score=score).filter(F.col(score) >= 0.5).drop(score)
