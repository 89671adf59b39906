"""Training order as files: token ids cut into sequences and stored in the order they are trained on.

All documents one after the other form a stream of token ids, cut into
sequences of equal length. A keyed Feistel network permutes the numbers of the
sequences, which gives each its slot without a table or a sort by random keys:
numbers that fall outside the range are permuted again until they fall inside.
Slots are cut into ranges, each written as one file of records of equal size,
so a reader that stopped at a slot computes where to go on.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmart.llm.text import binary, blocks
from cohortmart.session import new_run_dir

#: Token bytes of a sequence.
LENGTH = 2048
SHARD_BYTES = 16 * 1024 * 1024
#: Ends every document and fills the last sequence; no UTF-8 text holds this byte.
END = 255
#: The pattern by which texts are split before byte pairs are merged; it belongs to the published rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ROUNDS = 4


@dataclass(frozen=True)
class Permutation:
    """A keyed one-to-one map of 0..size-1 to itself."""

    size: int
    key: int

    def _half(self) -> np.uint64:
        return np.uint64(max(1, ((self.size - 1).bit_length() + 1) // 2))

    def _mix(self, half: np.ndarray, turn: int) -> np.ndarray:
        seed = np.random.default_rng([self.key, turn]).integers(1 << 63, dtype=np.uint64)
        mixed = (half + seed) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        return (mixed ^ mixed >> np.uint64(32)) & ((np.uint64(1) << self._half()) - np.uint64(1))

    def _walk(self, numbers: np.ndarray, turns: list[int], back: bool) -> np.ndarray:
        bits, out = self._half(), np.array(numbers, np.uint64)
        low, going = (np.uint64(1) << bits) - np.uint64(1), np.arange(len(out))
        while len(going):
            left, right = out[going] >> bits, out[going] & low
            for turn in turns:
                left, right = (right ^ self._mix(left, turn), left) if back else (right, left ^ self._mix(right, turn))
            out[going] = left << bits | right
            going = going[out[going] >= self.size]
        return out.astype(np.int64)

    def slots(self, sequences: np.ndarray) -> np.ndarray:
        return self._walk(sequences, [*range(_ROUNDS)], back=False)

    def sequences(self, slots: np.ndarray) -> np.ndarray:
        return self._walk(slots, [*reversed(range(_ROUNDS))], back=True)


@dataclass(frozen=True)
class TrainingOrder:
    """Where sequences are stored: slot s is record s % per_shard of file s // per_shard.

    A record is ``length`` token bytes and a line feed.
    """

    path: str
    size: int
    length: int
    per_shard: int
    key: int


def byte_tokens(text: Column) -> Column:
    """A text's UTF-8 bytes as token ids 0 to 244, and END; null counts as empty."""
    return F.concat(F.encode(F.coalesce(text, F.lit("")), "UTF-8"), F.lit(bytes([END])))


def load_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a file of byte-pair ranks; about 50,000, whatever the corpus."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def write_token_ids(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode every text once and return the stored column tokens: ids of two bytes, the lower byte first.

    Every document ends with the first id after the vocabulary; null counts as
    empty. The ids give the text back exactly.
    """
    spark = documents.sparkSession
    path, held = new_run_dir(spark, "token-ids"), spark.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=held.value, special_tokens={})
        end = len(held.value)
        for batch in blocks(batches):
            found = [np.array([*encoding.encode_ordinary(text or ""), end], "<u2").tobytes() for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["tokens"])

    documents.select("text").mapInArrow(run, "tokens binary").write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def write_training_order(
    documents: DataFrame, tokens: Column, key: int = 17, length: int = LENGTH, shard_bytes: int = SHARD_BYTES
) -> TrainingOrder:
    """Write the token ids of all documents in a random order fixed by ``key``.

    ``tokens`` gives a document's packed ids as binary, of any width that
    divides ``length``; null adds nothing. Documents follow each other as they
    are stored, so the table must be one that reads the same each time; a task
    that meets other rows than were measured fails. Repeated rows repeat, other
    columns are left out, and an empty table has no sequences. The last
    sequence is filled up with END bytes, which in ids of two bytes make 65535.
    """
    spark = documents.sparkSession
    packed = documents.select(tokens.alias("tokens"))
    # One number per partition of the input.
    sizes = dict(packed.groupBy(F.spark_partition_id()).agg(F.coalesce(F.sum(F.length("tokens")), F.lit(0))).collect())
    starts, total = {}, 0
    for part in sorted(sizes):
        starts[part] = total
        total += sizes[part]
    size, per_shard = -(-total // length), max(1, shard_bytes // (length + 1))
    order = TrainingOrder(new_run_dir(spark, "training-order"), size, length, per_shard, key)
    permutation = Permutation(size, key)
    held = spark.sparkContext.broadcast((starts, sizes))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole sequences, and the parts of those that begin or end in another task."""
        part = TaskContext.get().partitionId()
        at, read, rest = held.value[0].get(part, 0), 0, np.zeros(0, np.uint8)
        for batch in batches:
            data = binary(batch.column(0))[0]
            read += len(data)
            data = np.concatenate([rest, data])
            first = min(-at % length, len(data))
            last = first + (len(data) - first) // length * length
            ends = np.unique(np.concatenate([[0], np.arange(first, last + 1, length)]))
            rest, data = data[ends[-1] :], data[: ends[-1]]
            if len(ends) > 1:
                yield piece(at, ends, data)
                at += len(data)
        if read and at + len(rest) == total:  # the last bytes may all have gone out as the end of an earlier task's sequence
            rest = np.append(rest, np.full(-total % length, END, np.uint8))
        if len(rest):
            yield piece(at, np.array([0, len(rest)]), rest)
        if read != held.value[1].get(part, 0):
            raise RuntimeError(f"partition {part} of the documents changed while they were read")

    def piece(at: int, ends: np.ndarray, data: np.ndarray) -> pa.RecordBatch:
        """Pieces travel compressed: packed ids shrink by a third, which the shuffle's own codec doesn't achieve."""
        where, compress = at + ends[:-1], zstandard.ZstdCompressor(level=3).compress
        held = pa.array([compress(data[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(permutation.slots(where // length)), pa.array(where % length), held], ["slot", "at", "tokens"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by slot; the parts of a sequence follow each other."""
        rest, decompress = b"", zstandard.ZstdDecompressor().decompress
        for batch in batches:
            whole = []
            for tokens in map(decompress, batch.column(0).to_pylist()):
                rest = rest + tokens if rest else tokens
                if len(rest) > length:
                    raise RuntimeError("a sequence lacks some of its parts")
                if len(rest) == length:
                    whole.append(rest)
                    rest = b""
            yield pa.RecordBatch.from_arrays([pa.array(whole, pa.binary())], ["tokens"])
        if rest:
            raise RuntimeError("a sequence lacks some of its parts")

    (
        packed.mapInArrow(cut, "slot long, at long, tokens binary")
        .repartitionById(max(1, -(-size // per_shard)), F.floor(F.col("slot") / per_shard).cast("int"))
        .sortWithinPartitions("slot", "at").select("tokens")
        .mapInArrow(join, "tokens binary")
        .select(F.col("tokens").cast("string")).write.option("lineSep", "\n").text(order.path)
    )
    return order


def read_training_order(spark: SparkSession, order: TrainingOrder, first: int = 0) -> DataFrame:
    """slot, shard, sequence (its number in the stored corpus) and tokens, from slot ``first`` on."""
    length, per_shard, permutation = order.length, order.per_shard, Permutation(order.size, order.key)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, held in zip(batch.column(0).to_pylist(), batch.column(1)):
                shard = int(name.split("-")[1])
                rows = np.frombuffer(held.as_buffer(), np.uint8).reshape(-1, length + 1)[:, :length]
                slots = shard * per_shard + np.arange(len(rows))
                rows, slots = rows[slots >= first], slots[slots >= first]
                for k in range(0, len(rows), 4096):
                    part = np.ascontiguousarray(rows[k : k + 4096])
                    ends = np.arange(len(part) + 1, dtype=np.int32) * length
                    tokens = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(part)])
                    numbers = pa.array(permutation.sequences(slots[k : k + 4096]))
                    yield pa.RecordBatch.from_arrays([pa.array(slots[k : k + 4096]), pa.array(np.full(len(part), shard, np.int32)), numbers, tokens], ["slot", "shard", "sequence", "tokens"])

    files = spark.read.format("binaryFile").load(order.path).where(F.col("length") > 0)
    if first >= per_shard:
        files = files.where(F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int") >= first // per_shard)
    return files.select("_metadata.file_name", "content").mapInArrow(records, "slot long, shard int, sequence long, tokens binary")
