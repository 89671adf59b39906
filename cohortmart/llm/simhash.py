"""Near duplicates by SimHash fingerprints, compared bit plane by bit plane.

Fingerprints within ``radius`` bits agree in at least one of ``radius + 1``
bands, so only fingerprints that share a band are compared. A block of them is
stored vertically: bit k of all fingerprints forms one packed plane. A
fingerprint is compared with a whole block at once by adding up the planes in
which it differs with carry-save counters, 64 distances per word, and a block
is left as soon as every distance in it exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmart.llm.graph import connected_components
from cohortmart.llm.text import LOWER_TABLE, blocks, utf8
from cohortmart.session import ensure_checkpoint_dir

BITS = 64
#: Fingerprints that one task compares with each other or with another block.
BLOCK = 20_000


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a UTF-8 text over shingles of ``shingle`` words; 0 without words."""
    words = text.translate(LOWER_TABLE).split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(len(words) - shingle + 1, 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)[:n].tolist()
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, ends)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for k in range(0, n, 65536):
        bits = np.unpackbits(hashes[k : k + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """doc_id and fingerprint (long, the bits as two's complement) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            data, offsets = utf8(batch.column(1))
            data = data.tobytes()
            found = [fingerprint(data[a:b], shingle) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            held = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), held], ["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def planes(values: np.ndarray) -> np.ndarray:
    """Bit planes of fingerprints: row k holds bit k of all, packed into words of 64."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def within(values: np.ndarray, sliced: np.ndarray, size: int, radius: int) -> list[np.ndarray]:
    """For each value, the places in a sliced block of ``size`` fingerprints at most ``radius`` bits away."""
    found = []
    ones = ~np.uint64(0)
    for value in values.tolist():
        # counters[j] has a 1 for each fingerprint that differs in more than j planes so far.
        counters = np.zeros((radius + 1, sliced.shape[1]), np.uint64)
        for k in range(BITS):
            carry = sliced[k] ^ ones if value >> k & 1 else sliced[k]
            for j in range(radius + 1):
                counters[j], carry = counters[j] | carry, counters[j] & carry
            if k % 8 == 7 and (counters[radius] == ones).all():
                break
        near = np.unpackbits((~counters[radius]).view(np.uint8), bitorder="little")[:size]
        found.append(np.flatnonzero(near))
    return found


def _forest(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[list[int], list[int]]:
    """Links between two blocks that connect whatever lies within the radius: a forest, not all pairs."""
    values = left if left is right else np.concatenate([left, right])
    parent = np.arange(len(values))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    a, b = [], []
    sliced, shift = planes(right), len(values) - len(right)
    signed = values.view(np.int64)
    for x, near in enumerate(within(left, sliced, len(right), radius)):
        for y in (near + shift).tolist():
            p, q = root(x), root(y)
            if p != q:
                parent[max(p, q)] = min(p, q)
                a.append(int(signed[x]))
                b.append(int(signed[y]))
    return a, b


def near_links(distinct: DataFrame, radius: int, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``radius`` bits apart.

    A band value shared by more than ``block`` fingerprints is split into
    parts, and each pair of parts is compared by a task of its own.
    """
    cuts = [round(k * BITS / (radius + 1)) for k in range(radius + 2)]
    bands = [
        F.struct(F.lit(k).alias("band"), F.shiftrightunsigned("fingerprint", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)).alias("value"))
        for k, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:]))
    ]
    banded = distinct.select("fingerprint", F.explode(F.array(*bands)).alias("at")).select("fingerprint", "at.*")
    sizes = banded.groupBy("band", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    split = (
        banded.join(sizes.select("band", "value", parts.alias("parts")), ["band", "value"])
        .withColumn("own", own).withColumn("other", other)
        .select("fingerprint", "band", "value", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by group; a group can go on in the next batch."""
        rest = pd.DataFrame()
        keys = ["band", "value", "i", "j"]

        def links(rows: pd.DataFrame) -> pa.RecordBatch:
            a, b = [], []
            starts = np.flatnonzero((rows[keys] != rows[keys].shift()).any(axis=1).to_numpy())
            values = rows["fingerprint"].to_numpy(np.int64).view(np.uint64)
            own, i, j = (rows[c].to_numpy() for c in ("own", "i", "j"))
            for s, e in zip(starts, [*starts[1:], len(rows)]):
                if e - s < 2:
                    continue
                if e - s == 2:
                    if (int(values[s]) ^ int(values[s + 1])).bit_count() <= radius:
                        a.append(int(values[s : s + 1].view(np.int64)[0]))
                        b.append(int(values[s + 1 : s + 2].view(np.int64)[0]))
                    continue
                held = values[s:e]
                if i[s] == j[s]:
                    x, y = _forest(held, held, radius)
                else:
                    x, y = _forest(held[own[s:e] == i[s]], held[own[s:e] == j[s]], radius)
                a, b = a + x, b + y
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            rows = pd.concat([rest, batch.to_pandas()], ignore_index=True)
            if len(rows):
                last = (rows[keys] == rows[keys].iloc[-1]).all(axis=1).to_numpy()
                rest = rows[last]
                if not last.all():
                    yield links(rows[~last])
        if len(rest):
            yield links(rest)

    group = ["band", "value", "i", "j"]
    # The work lies in the comparisons, not in the bytes by which Spark would merge small partitions.
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return split.repartition(tasks, *group).sortWithinPartitions(*group).mapInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Link documents whose fingerprints differ in at most ``radius`` bits, directly or through others.

    One row per input row: doc_id, fingerprint (16 hex digits), component_id
    (the smallest doc_id reachable, itself included). Null, empty and blank
    texts have fingerprint zero, which is linked like any other. Null doc_ids
    never name a component unless it has no other. Other columns are left out.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    marked = fingerprints(documents, shingle).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = connected_components(near_links(distinct.select("fingerprint"), radius))
    named = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    # Both written, so that the sides of the joins are plain shuffles and Spark can split a huge group of copies.
    components = named.groupBy("root").agg(F.min("least").alias("component_id")).checkpoint()
    by_print = named.join(components, "root").select("fingerprint", "component_id").checkpoint()
    return marked.join(by_print, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
