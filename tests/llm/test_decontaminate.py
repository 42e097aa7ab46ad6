"""Benchmark questions in documents, with questions and documents made up for the test."""

from retailvault.llm.decontaminate import drop_contaminated, find_questions

QUESTION = "A train leaves Paris at 7 and travels 120 km at the speed of 60 km per hour, when does Anna arrive in the town"
OTHER = "Which of the following animals can sleep while it is standing on one leg in shallow water near the coast"


def test_finds_questions_and_their_variants(spark):
    filler = "words that have nothing to do with any question at all and go on for a while. "
    variant = QUESTION.replace("Paris", "Rome").replace("120", "300").replace("60", "75").replace("Anna", "Peter")
    mixed = QUESTION.replace("120", "7")  # two values of the question may stand for one value
    texts = [filler * 3 + QUESTION + ". " + filler, filler + variant, QUESTION, filler * 9, None, "", "A train leaves", "\n".join(OTHER.split()),
             " ".join(OTHER.split()[:8]) + " " + filler, filler + mixed, QUESTION + " " + OTHER, QUESTION + " " + QUESTION]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, window string")
    items = spark.createDataFrame([(1, QUESTION), (2, OTHER), (3, OTHER), (4, None), (5, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.covered > 0.9, r.changed) for r in find_questions(docs, items).collect()}
    assert got == {(0, 1): (True, False), (1, 1): (True, True), (2, 1): (True, False), (7, 2): (True, False), (9, 1): (True, True),
                   (10, 1): (True, False), (10, 2): (True, False), (11, 1): (True, False)}
    assert {r.doc_id for r in drop_contaminated(docs, items).collect()} == {3, 4, 5, 6, 8}
    assert find_questions(docs, items.limit(0)).count() == 0 and find_questions(docs.limit(0), items).count() == 0


def test_one_value_cannot_stand_for_two(spark):
    asked = "take 5 apples from the box then put 5 apples back into the box and count them all again"
    found = "take 6 apples from the box then put 9 apples back into the box and count them all again"
    docs = spark.createDataFrame([(1, found)], "doc_id long, text string")
    assert find_questions(docs, spark.createDataFrame([(1, asked)], "item_id long, text string")).count() == 0


def test_few_intact_words_at_any_place(spark):
    words = OTHER.split()
    changed = [w if i < 6 or 8 <= i < 14 else f"other{i}" for i, w in enumerate(words)]
    docs = spark.createDataFrame([(i, " ".join(["So."] * i + changed)) for i in range(5)], "doc_id long, text string")
    found = find_questions(docs, spark.createDataFrame([(1, OTHER)], "item_id long, text string")).collect()
    assert {r.doc_id: r.covered for r in found} == {i: 12 / 20 for i in range(5)}


def test_texts_in_capitals(spark):
    listed = "we met Anna, Peter, Maria, Paul, Laura, Simon, Clara and Jonas in Rome"  # a name in nearly every window
    texts = [QUESTION.upper(), QUESTION.replace("Anna", "Peter").upper(), listed.upper()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_questions(docs, spark.createDataFrame([(1, QUESTION), (2, listed)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.covered, r.changed) for r in found} == {(0, 1, 1.0, False), (1, 1, 1.0, True), (2, 2, 1.0, False)}


def test_long_text_with_many_matches(spark):
    # A copy of the text for each match would take some 30 GB.
    text = " ".join(f"{OTHER} and word{i}" for i in range(3000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = find_questions(docs, spark.createDataFrame([(1, OTHER)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.covered, r.changed) for r in found] == [(1, 1, 1.0, False)]
