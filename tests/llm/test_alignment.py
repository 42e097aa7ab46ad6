"""Alignment of two tokenizers against a comparison of all token pairs of whole texts."""

import hashlib
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from retailvault.llm import alignment
from retailvault.llm.tokens import tokenizer_path

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
TEXTS = [
    "The train is late.", "The  train\nis late . ", " The train is late.", None, "", " ", "\n", "a", "It's 12 é <|endoftext|> x </s> <0x0A>",
    "漢字 かな 漢字     x", "looks▁like a space", "tab\tand\r\nline \x00 \x1f end", "ﬁ ½ é", "😀 👩‍👩‍👧 ok", "word " * 400, "x" * 500, "The train is late.",
]


def tokens(text):
    """Ids and byte ranges of both sides, from the whole text."""
    ours, theirs = Tokenizer.from_file(tokenizer_path(FILES[0])), SentencePieceProcessor(model_file=tokenizer_path(FILES[1]))
    ours.encode_special_tokens = True
    out = []
    for ids, names in ((ours.encode(f" {text}", add_special_tokens=False).ids, alignment.token_bytes(ours)),
                       (theirs.encode(text), alignment.token_bytes(theirs))):
        if b"".join(names[i] for i in ids) != f" {text}".encode():
            return [], []
        at, spans = 0, []
        for i in ids:
            spans.append((at, at + len(names[i]), i))
            at = spans[-1][1]
        out.append(spans)
    return out


def expected(texts):
    both = {i: tokens(t) if t else ([], []) for i, t in enumerate(texts)}
    links = {i: [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]] for i, (a, b) in both.items()}
    counts = Counter(pair for found in links.values() for pair in set(found))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    out = {}
    for i, (a, b) in both.items():
        ends = sorted({x[1] for x in a} & {y[1] for y in b})
        groups = [[",".join(str(x[2]) for x in side if start < x[1] <= end) for side in (a, b)] for start, end in zip([0, *ends], ends)]
        text = ";".join("|".join(g) for g in groups)
        out[i] = (len(a), len(b), len(groups), len(links[i]), sum(counts[p] == most[p[0]] for p in links[i]), sum(counts[p] for p in links[i]),
                  hashlib.sha256(text.encode()).hexdigest() if a else "")
    return out


@pytest.mark.parametrize("frequent", [50_000, 3])
def test_equals_all_token_pairs(spark, tmp_path, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int").repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = alignment.document_alignment(spark, str(tmp_path)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected(TEXTS)


def test_pieces_give_the_tokens_of_whole_texts():
    both = alignment.Encoders(*map(tokenizer_path, FILES))
    assert both.apart
    for text in TEXTS:
        a, b = tokens(text) if text else ([], [])
        got = both.ids([text or ""])
        assert got[0].tolist() == [x[2] for x in a] and got[1].tolist() == [y[2] for y in b]


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert alignment.document_alignment(spark, str(tmp_path)).count() == 0
