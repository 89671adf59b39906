"""Exact duplicates by content-defined chunks.

A text is cut where its own content says so, so equal passages give equal
chunks wherever they stand. Distinct chunks are brought together once to
verify that no two share an identifier; from then on a document is its ordered
list of identifiers, and lists are compared instead of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmart.session import ensure_checkpoint_dir

#: A chunk ends at the first "e " or line end after 1,000 characters, and after 8,000 in any case.
CHUNK = r"(?s).{1000,8000}?(?:e |\n)|.{1,8000}"


def _identifier(chunk: Column, seed: int) -> Column:
    """Two independent 64-bit hashes."""
    return F.struct(F.xxhash64(F.lit(seed), chunk).alias("a"), F.xxhash64(chunk, F.lit(seed), chunk).alias("b"))


def verified_seed(texts: DataFrame, column: str) -> int:
    """The first seed for which different chunks of ``column`` never share an identifier."""
    seed = 0
    while True:
        chunks = texts.select(F.explode(F.regexp_extract_all(column, F.lit(CHUNK), F.lit(0))).alias("chunk"))
        distinct = chunks.select(_identifier(F.col("chunk"), seed).alias("id"), "chunk").distinct()
        if distinct.groupBy("id").count().where("count > 1").isEmpty():
            return seed
        seed += 1


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents with identical texts; of each group the largest doc_id stays.

    One row per input row: doc_id, keep_id, group_size (rows of the group),
    kept, text_sha256. A null text counts as empty. Rows that repeat a doc_id
    with the same text stay or go together. Where every doc_id of a group is
    null, keep_id is null and all its rows stay. Other columns are left out.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    seed = verified_seed(texts, "text")
    recipes = texts.select(
        "doc_id",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.transform(F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)), lambda x: _identifier(x, seed)).alias("recipe"),
    ).checkpoint()
    # Written, so that both sides of the join are plain shuffles and Spark can split a huge group.
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).checkpoint()
    return recipes.join(groups, "recipe").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
