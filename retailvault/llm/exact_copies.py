"""Exact copies of documents, found by comparing recipes of content-defined chunks.

A text without white space is cut into chunks at places that its own content defines.  Each chunk
gets a short identifier, and the chunks of all documents together show which identifiers are
verified: those that stand for one content only.  Two texts are equal when their lists of verified
identifiers are.  Texts are read once, where they lie; only identifiers are shuffled.

Defined results: a null text counts as an empty one, and empty texts are copies of each other.  Of
equal texts the one with the most characters stays, then the smallest id.  Where rows share an id,
``exact_groups`` gives them one result, but ``drop_exact_copies`` tells their texts apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailvault.session import scratch_path
from retailvault.sources.tables import read_table, write_stage

WHITE_SPACE = " \t\n\x0b\f\r"
#: A chunk has 512 to 4096 characters and ends with the first sentence end in between.
CHUNK = r"(?s).{512,4095}?[.!?。！？]|.{1,4096}"


def without_space(text: Column) -> Column:
    """The text without any ASCII white space."""
    text = F.coalesce(text, F.lit(""))
    for c in WHITE_SPACE:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def exact_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``."""
    spark = docs.sparkSession
    texts = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(F.length(f"`{text}`"), F.lit(0)).alias("n_chars"),
                        without_space(F.col(f"`{text}`")).alias("solid"))
    chunks = F.regexp_extract_all("solid", F.lit(CHUNK), F.lit(0))
    recipes = write_stage(texts.select(
        "doc_id", "n_chars", F.sha2("solid", 256).alias("text_sha256"),
        F.transform(chunks, lambda c: F.struct(F.xxhash64(c).alias("id"), F.sha2(c, 256).alias("content"))).alias("chunks"),
    ), scratch_path(spark, "recipes"))

    used = recipes.select("doc_id", F.explode("chunks").alias("chunk")).select("doc_id", "chunk.*")
    ambiguous = (used.groupBy("id").agg(F.min("content").alias("first"), F.max("content").alias("last"))
                 .filter("first != last").select("id"))
    unverified = used.join(ambiguous, "id", "left_semi").select("doc_id").distinct().withColumn("unverified", F.lit(True))

    # Lists with an unverified identifier also compare their chunks' contents.
    lists = recipes.join(unverified, "doc_id", "left").select(
        "doc_id", "n_chars", "text_sha256", F.col("chunks.id").alias("recipe"),
        F.when(F.col("unverified"), F.col("chunks.content")).otherwise(F.array().cast("array<string>")).alias("contents"))
    lists = lists.withColumn("recipe_hash", F.xxhash64("recipe", "contents"))
    key = ["recipe_hash", "recipe", "contents"]
    groups = lists.groupBy(*key).agg(
        F.count("*").alias("group_size"),
        F.min(F.struct((-F.col("n_chars")).alias("fewest"), F.col("doc_id").alias("keep_id"))).alias("best"))
    return lists.join(groups.select(*key, "group_size", "best.keep_id"), key).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def repeated_ids(docs: DataFrame) -> DataFrame:
    """Ids that several rows share."""
    return docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns: each text once, also where rows repeat or share an id."""
    if repeated_ids(docs).isEmpty():
        dropped = exact_groups(docs).filter("not kept").select("doc_id").distinct()
        return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    row = F.concat_ws("-", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.sha2(F.coalesce("text", F.lit("")), 256))
    named = docs.withColumn("_rv_row", row)
    dropped = exact_groups(named, doc_id="_rv_row").filter("not kept").select(F.col("doc_id").alias("_rv_row")).distinct()
    return named.join(dropped, "_rv_row", "left_anti").dropDuplicates(["_rv_row"]).select(docs.columns)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for each group of equal texts."""
    return exact_groups(read_table(spark, data_dir, "documents"))
