"""The operators of this package applied to the stored tables.

Each job takes the session and the folder of the tables and returns one row
per document or conversation. Texts, spans and files are condensed to counts
and digests, so that results of different runs are easy to compare.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortmart.llm import (
    bpe,
    chat,
    decontaminate,
    divergence,
    exact_dedup,
    infill,
    language,
    licences,
    mixing,
    quality,
    sharding,
    simhash,
    training_order,
)
from cohortmart.sources.tables import scan_table

SHARDS = 16
SEQUENCE = 2048  # token ids


def text_digest(text: Column) -> Column:
    return F.sha2(text, 256)


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shuffle all documents and put them into 16 shards of equal row counts."""
    path = sharding.write_shuffled_shards(scan_table(spark, sf_dir, "documents"), SHARDS)
    text = F.coalesce("text", F.lit(""))
    return spark.read.parquet(path).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def order_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the token ids of all documents in training order, in sequences of 2,048, and read them back."""
    ranks = training_order.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    ids = training_order.write_token_ids(scan_table(spark, sf_dir, "documents"), ranks)
    order = training_order.write_training_order(ids, F.col("tokens"), length=2 * SEQUENCE)
    stored = training_order.read_training_order(spark, order)
    return stored.select("slot", "shard", "sequence", (F.length("tokens") / 2).cast("long").alias("n_tokens"), F.crc32("tokens").alias("tokens_crc32"))


def classify_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document by a language model of the texts that are labelled good."""
    return quality.classify_quality(scan_table(spark, sf_dir, "documents"), good_ids(spark, sf_dir))


def good_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scan_table(spark, sf_dir, "labels").where("quality = 1").select("doc_id")


def deduplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents with identical texts and name the one that stays."""
    return exact_dedup.exact_duplicates(scan_table(spark, sf_dir, "documents"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and read turns and learnt texts back from the output."""
    formatted = chat.format_conversations(conversations)
    kind = conversations.schema["conv_id"].dataType.simpleString()
    kinds = f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    schema = to_arrow_schema(StructType.fromDDL(kinds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda text: hashlib.sha256(text.encode("utf-8")).hexdigest()
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(*(column.to_pylist() for column in batch.columns)):
                turns = chat.read_turns(text)
                learnt = "".join(chat.read_learnt(text, [(x["start"], x["end"]) for x in spans]))
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                rows.append((conv_id, len(turns), digest(said), len(learnt), digest(learnt), len(text)))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    return formatted.mapInArrow(run, kinds)


def identify_document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document; a fifth of them is held out from learning."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    documents = scan_table(spark, sf_dir, "documents")
    model = language.fit_languages(documents.where(~held_out))
    found = language.identify_languages(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def scan_document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find licence phrases and licence lines in every document."""
    found = licences.scan_licences(scan_table(spark, sf_dir, "documents"))
    base = F.array_sort(F.array_distinct("places.label"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.place").alias("first_word"),
        F.array_max("places.place").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.col("matches.label"))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("matches.containment"), F.lit(0.0))).alias("score"),
    )


def link_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose fingerprints over three-word shingles differ in two bits or fewer."""
    return simhash.near_duplicates(scan_table(spark, sf_dir, "documents"), shingle=3, radius=2)


def vocabulary() -> bpe.Vocabulary:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return bpe.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document and decode it again."""
    return token_digests(bpe.encode_decode(scan_table(spark, sf_dir, "documents"), vocabulary()))


def token_digests(encoded: DataFrame) -> DataFrame:
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        text_digest(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        text_digest("decoded").alias("decoded_sha256"),
    )


def find_benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find passages of benchmark items in every document."""
    found = decontaminate.contaminated_passages(scan_table(spark, sf_dir, "documents"), scan_table(spark, sf_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        text_digest(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def compare_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the wording of all sources of each language."""
    return divergence.source_divergence(scan_table(spark, sf_dir, "documents"))


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a mix of all documents in which sources have weights 1, 2, 3 in turn."""
    mix = mixing.mix_sources(scan_table(spark, sf_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def make_infill_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Turn half of the documents into fill-in-the-middle examples and rebuild the texts from them."""
    made = infill.fill_in_middle(scan_table(spark, sf_dir, "documents"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        text_digest("output").alias("output_sha256"),
        text_digest(infill.restored(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
