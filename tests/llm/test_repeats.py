"""Repeated byte strings against a search over all windows of small texts."""

import hashlib
import random
from collections import Counter

from retailvault.llm.repeats import LENGTH, remove_repeats


def expected(texts):
    """Bytes, removed bytes, removed runs and remaining bytes of each text, by brute force."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + LENGTH] for r in raw for i in range(len(r) - LENGTH + 1))
    for r in raw:
        gone = bytearray(len(r))
        for i in range(len(r) - LENGTH + 1):
            if seen[r[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = b"\x01" * LENGTH
        yield len(r), sum(gone), len([x for x in bytes(gone).split(b"\x00") if x]), bytes(b for b, g in zip(r, gone) if not g)


def made_up_texts():
    """Random words with passages copied at odd places, periodic texts and near misses, made up for the test."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    texts = [text(rng.randint(1, 400)) for _ in range(40)]
    for _ in range(60):
        source, target = rng.choice(texts), rng.randrange(len(texts))
        at, size, into = rng.randrange(len(source)), rng.choice([150, 190, 199, 200, 201, 230, 400, 900]), rng.randrange(len(texts[target]))
        texts[target] = texts[target][:into] + source[at:at + size] + texts[target][into:]
    whole = text(150)
    return [*texts, whole, whole, whole[:300], whole[100:], "ab" * 300, "x" * 199, "x" * 200, "x" * 450, None, "", None, "short"]


def test_equals_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, start string").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.remaining)) for r in remove_repeats(docs).collect()}
    assert got == dict(enumerate(expected(texts)))
    assert 0 < sum(r[1] for r in got.values()) < sum(r[0] for r in got.values())


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
