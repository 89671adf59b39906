"""The jobs over stored tables: their digest columns against plain Python on the smallest tables."""

import os
from collections import Counter

import plain
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortmart.llm import jobs, licences, training_order


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def stored(folder):
    rows = pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    return {r["doc_id"]: r["text"] for r in rows}


def test_shards(spark, folder, stored):
    rows = jobs.shard_documents(spark, folder).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len((t or "").encode("utf-8")) + 1, plain.crc(t)) for i, t in stored.items()}
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == {*range(16)} and max(sizes.values()) - min(sizes.values()) <= 1


def test_training_order(spark, folder, stored):
    ranks = training_order.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoding = tiktoken.Encoding("test", pat_str=training_order.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = jobs.order_documents(spark, folder).collect()
    size = sum(len(encoding.encode_ordinary(t or "")) + 1 for t in stored.values())
    assert len(rows) == -(-size // 2048) == len({r.sequence for r in rows}) and {r.n_tokens for r in rows} == {2048}


def test_duplicates(spark, folder, stored):
    exact = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in jobs.deduplicate_documents(spark, folder).collect()}
    assert exact == plain.duplicates(stored)
    near = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in jobs.link_near_duplicates(spark, folder).collect()}
    prints = {i: plain.simhash(t) for i, t in stored.items()}
    roots = plain.components(prints)
    assert near == {i: (prints[i], roots[i]) for i in stored}


def test_licences(spark, folder, stored):
    for r in jobs.scan_document_licences(spark, folder).collect():
        found = plain.phrases(stored[r.doc_id], licences.PHRASES)
        labels = {label for _, label in found}
        assert (r.n_words, r.n_base, r.base_labels) == (len(plain.words(stored[r.doc_id])), len(found), ",".join(sorted(labels)))
        assert (r.first_word, r.last_word) == ((found[0][0], found[-1][0]) if found else (None, None))
        assert labels <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_tokens(spark, folder, stored):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    for r in jobs.encode_documents(spark, folder).collect():
        ids = library.encode(stored[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), plain.sha(" ".join(map(str, ids))))
        assert r.decoded_sha256 == plain.sha(library.decode(ids, skip_special_tokens=False))


def test_benchmark_passages(spark, folder, stored):
    items = {r["item_id"]: r["text"] for r in pq.read_table(f"{folder}/benchmark.parquet").to_pylist()}
    want = plain.contamination(stored, items)
    for r in jobs.find_benchmark_passages(spark, folder).collect():
        n_words, hit, ids = want[r.doc_id]
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (n_words, hit, len(ids), plain.sha(",".join(ids)), hit > 0)


def test_languages_of_held_out_documents(spark, folder):
    found = jobs.identify_document_languages(spark, folder)
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    held = found.where("held_out and lang_pred <> 'und'").join(known.where("lang is not null"), "doc_id")
    right, n = held.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert right >= 0.9 * n


def test_quality_follows_the_labels(spark, data_dir):
    judged = jobs.classify_documents(spark, f"{data_dir}/sf0.01")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    share = {r.quality: r.share for r in judged.join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("accepted").cast("int")).alias("share")).collect()}
    assert share[1] >= 0.98 and share[0] <= 0.2
