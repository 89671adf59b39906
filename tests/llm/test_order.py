"""Shuffled shards and files in training order."""

import glob
import os

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from cohortmart.llm import sharding, training_order as order


def test_shards_hold_every_row_once_in_even_numbers(spark, table, odd):
    rows = [*odd.items()] * 3 + [(None, None)] * 5
    path = sharding.write_shuffled_shards(table(rows), 7, bucket_bytes=20_000)
    got = spark.read.parquet(path).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in got) == sorted((str(i), str(t)) for i, t in rows)
    slots = {k: sorted(r.slot for r in got if r.shard == k) for k in range(7)}
    assert all(x == [*range(len(x))] for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = spark.read.parquet(sharding.write_shuffled_shards(table(rows[::-1]), 7, bucket_bytes=20_000)).collect()
    assert sorted((r.shard, r.slot, str(r.doc_id)) for r in again) == sorted((r.shard, r.slot, str(r.doc_id)) for r in got)


def test_columns_named_like_the_working_columns_stay(spark, table):
    named = table({1: "a", 2: "b"}).selectExpr("doc_id as _bucket", "text as `_ORDER`", "source as slot")
    got = spark.read.parquet(sharding.write_shuffled_shards(named, 2)).collect()
    assert sorted((r._bucket, r["_ORDER"], r.slot) for r in got) == [(1, "a", 0), (2, "b", 0)]


def test_shuffled_order_does_not_follow_ids(spark, table):
    path = sharding.write_shuffled_shards(table({k: "text" for k in range(1000)}), 1)
    ids = [r.doc_id for r in spark.read.parquet(path).orderBy("slot").collect()]
    assert abs(np.corrcoef(ids, range(1000))[0, 1]) < 0.15


def test_no_rows_give_no_shards(spark, table):
    path = sharding.write_shuffled_shards(table({}), 4)
    assert not glob.glob(path.removeprefix("file:") + "/shard=*")


@pytest.mark.parametrize("size", [1, 2, 3, 5, 64, 65, 1000, 4097])
def test_permutation_reaches_every_slot_and_back(size):
    permutation = order.Permutation(size, key=9)
    slots = permutation.slots(np.arange(size))
    assert sorted(slots) == [*range(size)]
    assert (permutation.sequences(slots) == np.arange(size)).all()


def test_sequences_in_corpus_order_give_the_texts_back(spark, table, odd):
    documents = table(odd).repartition(5, "doc_id").sortWithinPartitions("doc_id").checkpoint()
    made = order.write_training_order(documents, order.byte_tokens(F.col("text")), length=64, shard_bytes=65 * 100)
    rows = order.read_training_order(spark, made).collect()
    assert sorted(r.slot for r in rows) == [*range(made.size)]
    assert all(r.shard == r.slot // made.per_shard for r in rows)
    stream = b"".join(r.tokens for r in sorted(rows, key=lambda r: r.sequence))
    texts = b"".join((r.text or "").encode("utf-8") + b"\xff" for r in documents.select("text").collect())
    assert stream == texts + b"\xff" * (-len(texts) % 64)
    # A reader that goes on at a slot finds its record by arithmetic.
    later = order.read_training_order(spark, made, first=230).collect()
    assert {(r.slot, bytes(r.tokens)) for r in later} == {(r.slot, bytes(r.tokens)) for r in rows if r.slot >= 230}
    files = sorted(glob.glob(made.path.removeprefix("file:") + "/part-*"))
    with open(files[2], "rb") as file:
        file.seek(30 * 65)
        assert file.read(64) == next(r.tokens for r in rows if r.slot == 230)


@pytest.mark.parametrize("sizes", [[500, 10], [10, 10], [3], [500, 10, 0], [0, 70, 1, 0, 2], [60, 4], [64, 64, 1]])
def test_small_last_partitions_lose_nothing(spark, table, sizes):
    texts = {k: chr(97 + k) * n for k, n in enumerate(sizes)}
    documents = table(texts).repartitionById(len(sizes), F.col("doc_id").cast("int")).checkpoint()
    made = order.write_training_order(documents, F.encode("text", "UTF-8"), length=64)
    rows = sorted(order.read_training_order(spark, made).collect(), key=lambda r: r.sequence)
    stream = "".join(texts.values()).encode()
    assert b"".join(r.tokens for r in rows) == stream + b"\xff" * (-len(stream) % 64)


def test_no_documents_give_no_sequences(spark, table):
    made = order.write_training_order(table({}), order.byte_tokens(F.col("text")))
    assert made.size == 0 and order.read_training_order(spark, made).count() == 0


def test_stored_ids_decode_to_the_texts(spark, table, odd):
    ranks = order.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoding = tiktoken.Encoding("test", pat_str=order.PATTERN, mergeable_ranks=ranks, special_tokens={})
    made = order.write_training_order(order.write_token_ids(table(odd), ranks), F.col("tokens"), length=128)
    rows = sorted(order.read_training_order(spark, made).collect(), key=lambda r: r.sequence)
    ids = np.frombuffer(b"".join(r.tokens for r in rows), "<u2")
    ids = ids[ids != 65535]
    ends = np.flatnonzero(ids == len(ranks))
    texts = [encoding.decode(part[part != len(ranks)].tolist()) for part in np.split(ids, ends + 1)[:-1]]
    assert ends[-1] == len(ids) - 1 and sorted(texts) == sorted(t or "" for t in odd.values())
