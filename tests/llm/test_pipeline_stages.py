"""What the copy stages keep where rows repeat or share an id, and the jobs over tables without rows."""

import pytest

from retailvault.llm import conversations, exact_copies, main_text, near_copies, packing, pseudonyms, secrets, token_counts
from retailvault.llm.tokens import tokenizer_path

LONG = " ".join(f"word{i}" for i in range(60))
ROWS = [(1, "first text"), (1, "first text"), (1, "a text of its own"), (2, "first  text"), (3, LONG), (3, "another text"), (4, f"{LONG} more"),
        (5, f"{LONG} and more"), (6, None), (6, None), (7, "")]


def test_each_text_stays_once(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in ROWS], "doc_id long, text string, kept string").repartition(4)
    left = exact_copies.drop_exact_copies(docs)
    assert left.columns == docs.columns
    texts = sorted((r.text or "").replace(" ", "") for r in left.collect())
    assert texts == sorted({(t or "").replace(" ", "") for _, t in ROWS})
    near = sorted((r.doc_id, r.text) for r in near_copies.drop_near_copies(left.filter("text != ''")).collect())
    assert [i for i, t in near if (t or "").startswith(LONG)] == [3, 4]  # 3 shares its id with another text
    assert "another text" in {t for _, t in near} and "a text of its own" in {t for _, t in near}


@pytest.mark.parametrize("job", [
    exact_copies.exact_groups, exact_copies.drop_exact_copies, near_copies.drop_near_copies,
    lambda docs: token_counts.count_tokens(docs, tokenizer_path("byte_bpe_50k.json")),
    lambda docs: packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json")),
    lambda docs: pseudonyms.pseudonymise(docs, "made-up key"),
    lambda docs: conversations.format_conversations(docs.selectExpr("doc_id AS conv_id", "1L AS turn", "text AS role", "text")),
])
def test_no_rows(spark, job):
    assert job(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_no_pages_or_secrets(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert main_text.page_texts(spark, str(tmp_path)).count() == secrets.document_secrets(spark, str(tmp_path)).count() == 0
