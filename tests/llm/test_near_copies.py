"""Near copies against a comparison of all pairs of small texts."""

import random
import re

from retailvault.llm import near_copies
from retailvault.llm.near_copies import near_groups


def expected(texts, words, percent):
    sets = []
    for t in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))}


def made_up_texts():
    """Random texts, edited copies of them, and texts around one common passage, made up for the test."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(2, 7))) for _ in range(2000)]
    text = lambda n: rng.choices(words, k=n)
    texts, passage = [], text(60)
    for _ in range(60):
        base = text(rng.randint(5, 300))
        for _ in range(rng.choice([1, 1, 2, 3, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [" ".join(text(rng.randint(1, 30)) + passage + text(rng.randint(1, 30))) for _ in range(120)]
    base = text(200)
    for _ in range(150):  # more than a node compares at once
        copy = list(base)
        copy[rng.randrange(200)] = rng.choice(words)
        texts.append("\n".join(copy).upper().replace("É", "é"))
    return [*texts, None, "", " \t\n", "one", "One", "one two", "one  two", "two one", "x" * 3000]


def test_equals_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, node string").repartition(6)
    for words, percent in ((3, 85), (5, 80)):
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_groups(docs, words=words, percent=percent).collect()}
        assert got == expected(texts, words, percent)


def test_copies_alike_only_through_their_original(spark):
    """Random words, made up for the test: 1,200 copies are each close to one text, but not to each other."""
    rng = random.Random(5)
    original = [f"w{rng.randrange(10**6)}" for _ in range(300)]
    texts = [" ".join(original)]
    for i in range(1200):
        copy = list(original)
        for at in rng.sample(range(300), 7):
            copy[at] = f"c{i}at{at}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    assert {r.component_id for r in near_groups(docs, words=3, percent=85).collect()} == {0}


def test_no_documents(spark):
    assert near_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_links_far_from_the_centre_of_a_large_group(spark, monkeypatch):
    """Random words, made up for the test: in each group of edited copies only two are alike enough to be linked."""
    monkeypatch.setattr(near_copies, "SMALL", 8)
    rng, texts = random.Random(11), []
    for group in range(8):
        original = [f"w{rng.randrange(10**6)}" for _ in range(400)]
        for i in range(150):
            copy = list(original)
            for at in range(rng.randrange(12), 400, 80 if i < 2 else 16):
                copy[at] = f"g{group}c{i}at{at}"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    linked = {r.doc_id: r.component_id for r in near_copies.near_groups(docs, words=3, percent=85).collect() if not r.kept}
    assert linked == {150 * group + 1: 150 * group for group in range(8)}
