"""Benchmark questions in documents, also with other numbers, names and units.

Texts become templates: numbers, units and names give way to typed placeholders.  Runs of ``WINDOW``
template words are hashed and joined with all those of the benchmark.  A match fixes where the whole
question would lie in the document, and both are compared there word by word.  If a question was only
given other parameters, each of its values stands for one value in the document; where it stands for
several, the match is a coincidence and is dropped.  A document holds a question if at least half of
the question's words are found.

Every window of the documents is looked up, as a question with changed words may leave only a few of
its own intact.  Texts in capitals don't show which words are names: the benchmark's windows are also
looked up without placeholders for names, and a name may stand for any word in capitals.  Only
DataFrame operations are used.

The lookup only carries ids and positions, so a long text with many matches takes no more memory than its
words do.  Texts are read again, and shuffled, only for documents with a match.  Beyond ``BROADCAST_ROWS``
windows of the benchmark, the documents' windows are shuffled too, as hashes.

Defined results: null texts, and questions of fewer than WINDOW words, match nothing.  Repeated
questions count as one, under the smallest id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailvault.llm.near_copies import probably_among
from retailvault.session import scratch_path
from retailvault.sources.tables import read_table, write_stage

WINDOW, COVERED, BROADCAST_ROWS = 5, 0.5, 1_000_000
#: Places in a text that are compared at a time lie within so many words.
STRETCH = 1 << 16
#: A capital after a lower-case letter, digit or comma and a space starts a name, not a sentence.
#: After digits and commas, a word in capitals is one only if lower-case letters go before them.
NAME = (r"\p{Lu}(?:(?<=\p{Ll}[,;]?\s\p{Lu})|(?<=[\d,;]\s\p{Lu})(?:(?=\p{Ll})|(?<=\p{Ll}[,;]?\s\d[\d.,:/]{0,20}\s\p{Lu})))"
        r"[\p{L}'’-]*+")
NUMBER = r"\d[\d.,:/]*+"
#: Units count only after a number.
UNIT = (r"⟨number⟩(\s)(?:mm|cm|m|km|inch(?:es)?|feet|foot|miles?|mg|g|kg|tons?|ml|l|lit(?:er|re)s?|s|sec(?:onds?)?|min(?:utes?)?|h|hours?|days?|"
        r"weeks?|months?|years?|dollars?|euros?|cents?|degrees?|percent|mph|km/h)(?![\p{L}\d])")


def words_of(text: Column) -> Column:
    return F.split(F.trim(text, F.lit(" \t\n\r")), r"\s+")


def template(text: Column) -> Column:
    """The text's words with placeholders; there are as many as before."""
    named = F.regexp_replace(text, NAME, "⟨name⟩")
    counted = F.regexp_replace(F.regexp_replace(F.lower(named), NUMBER, "⟨number⟩"), UNIT, "⟨number⟩$1⟨unit⟩")
    return words_of(F.lower(F.when(text.rlike("[0-9]"), counted).otherwise(named)))


def with_windows(rows: DataFrame) -> DataFrame:
    """One row for every window: its position ``at``, its hash, and all words of the template."""
    def hashes(words: Column) -> Column:
        starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW))
        return F.struct(words.alias("words"), F.transform(starts, lambda i: F.struct(
            i.alias("at"), F.xxhash64(*[words[i + k] for k in range(WINDOW)]).alias("window"))).alias("windows"))

    made = F.transform(F.array(template(F.col("text"))), hashes)[0]  # one template for each text, not for each window
    # An inner explode would add a filter that makes every template a second time; the join drops nulls as well.
    found = rows.withColumn("made", made).select(*rows.columns, "made.words", F.explode_outer("made.windows").alias("found"))
    return found.select(*rows.columns, "words", "found.*")


def shared_places(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Where in a document a question would lie, one row for each STRETCH of its words: ``row`` (a hash of its id and text),
    ``doc_id`` and ``leads`` (the question, its number of words, and the position of its first word)."""
    spelled = items.select("item", "n_words", F.explode(F.array("item_text", F.upper("item_text"))).alias("text"))
    asked = with_windows(spelled).filter("window is not null").select("item", "n_words", "window", F.col("at").alias("item_at")).distinct()
    if asked.count() <= BROADCAST_ROWS:
        asked = F.broadcast(asked)
    windows = with_windows(docs).select("row", "doc_id", "at", "window")
    leads = windows.join(asked, "window").select("row", "doc_id", "item", "n_words", (F.col("at") - F.col("item_at")).alias("lead")).distinct()
    return leads.groupBy("row", "doc_id", F.floor(F.col("lead") / STRETCH).alias("stretch")).agg(
        F.collect_list(F.struct("item", "n_words", "lead")).alias("leads"))


def find_questions(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document (``doc_id``) and a question (``item_id``) that it holds, with the found share
    of the question's words (``covered``) and whether values differ (``changed``)."""
    items = benchmark.filter("text is not null").groupBy(F.col("text").alias("item_text")).agg(F.min("item_id").alias("item_id"))
    items = items.select("*", F.xxhash64("item_text").alias("item"), template(F.col("item_text")).alias("item_words"))
    docs = docs.filter("text is not null").select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    places = write_stage(shared_places(docs, items.withColumn("n_words", F.size("item_words"))), scratch_path(docs.sparkSession, "question-places"))

    def parts(both: Column) -> Column:
        """The words at each place, with and without placeholders."""
        return F.transform("leads", lambda x: F.struct(
            x.item.alias("item"), x.lead.alias("lead"),
            F.slice(both.template, F.greatest(x.lead, F.lit(0)) + 1, x.n_words).alias("template_part"),
            F.slice(both.words, F.greatest(x.lead, F.lit(0)) + 1, x.n_words).alias("text_part")))

    held_words = F.array(F.struct(template(F.col("text")).alias("template"), words_of(F.col("text")).alias("words")))
    texts = probably_among(docs, places).drop("doc_id").join(places, "row")
    found = texts.select("doc_id", F.transform(held_words, parts)[0].alias("parts")).select("doc_id", F.explode_outer("parts").alias("part"))
    matches = found.select("doc_id", "part.*").join(items, "item")

    item_first = F.greatest(-F.col("lead"), F.lit(0)) + 1
    template_part, text_part = F.col("template_part"), F.col("text_part")
    item_part = F.slice("item_words", item_first, F.size("item_words"))

    def name_in_capitals(a: Column, b: Column) -> Column:
        return (b.word == F.upper(b.word)) & (a == F.regexp_replace(b.template, r"^\p{L}[\p{L}'’-]*+", "⟨name⟩"))

    same = F.when(F.exists(item_part, lambda w: w.startswith("⟨name⟩")), F.zip_with(
        item_part, F.zip_with(template_part, text_part, lambda t, w: F.struct(t.alias("template"), w.alias("word"))),
        lambda a, b: F.when((a == b.template) | (a.startswith("⟨name⟩") & name_in_capitals(a, b)), a))).otherwise(
        F.zip_with(item_part, template_part, lambda a, b: F.when(a == b, a)))
    values = F.when(F.exists(same, lambda w: w.startswith("⟨")), F.filter(F.zip_with(
        same, F.zip_with(F.slice(words_of(F.col("item_text")), item_first, F.size("item_words")), text_part,
                         lambda a, b: F.struct(F.lower(a).alias("asked"), F.lower(b).alias("found"))),
        lambda w, pair: F.when(w.startswith("⟨"), pair)), lambda pair: pair.isNotNull())).otherwise(F.array())
    placed = matches.select(
        "doc_id", "item_id", F.size("item_words").alias("n_words"), F.array_distinct(values).alias("slots"),
        F.filter(F.transform(same, lambda w, i: F.when(w.isNotNull(), i + item_first)), lambda i: i.isNotNull()).alias("places"))

    def consistent(one: Column) -> Column:
        return F.size(one.slots) == F.size(F.array_distinct(one.slots.asked))

    held = placed.groupBy("doc_id", "item_id", "n_words").agg(F.collect_set(F.struct("slots", "places")).alias("found"))
    held = held.withColumn("found", F.filter("found", consistent)).select(
        "doc_id", "item_id", "n_words", F.size(F.array_distinct(F.flatten("found.places"))).alias("n_found"),
        F.exists(F.flatten("found.slots"), lambda s: s.asked != s.found).alias("changed"))
    return held.withColumn("covered", F.col("n_found") / F.col("n_words")).filter(F.col("covered") >= COVERED).select(
        "doc_id", "item_id", "covered", "changed")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no question, with all their columns."""
    return docs.join(find_questions(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark question, with the question."""
    return find_questions(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
