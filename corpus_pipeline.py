"""From raw documents to token ids, stage by stage.

Every stage reads what its predecessor kept. Its result is written below the
shared folder of the cluster and read again, so a lost executor costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmart.llm import bpe, decontaminate, exact_dedup, jobs, quality, simhash
from cohortmart.session import new_run_dir
from cohortmart.sources.tables import scan_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents that are not in ``dropped`` (doc_id); its ids are hashed, the texts needn't be sorted."""
    return docs.join(dropped.select("doc_id").hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read unlike the texts labelled good."""
    judged = quality.classify_quality(docs, jobs.good_ids(spark, sf_dir))
    return _without(docs, judged.where("not accepted"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of identical texts."""
    return _without(docs, exact_dedup.exact_duplicates(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    linked = simhash.near_duplicates(docs, shingle=3, radius=2)
    return _without(docs, linked.where("doc_id <> component_id"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontaminate.contaminated_passages(docs, scan_table(spark, sf_dir, "benchmark"))
    return _without(docs, found.where(F.size("spans") > 0))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document, and the text they decode to."""
    return bpe.encode_decode(docs, jobs.vocabulary())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("BPE encoding and decoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs, folder = scan_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
