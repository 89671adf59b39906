"""Mixing sources to target weights by balanced sampling.

Each source has a target number of words. All its documents are taken equally
often in expectation; the part below one full copy is drawn by the cube method.
It moves the chances of three documents at a time in the one direction that
changes neither the expected number of documents nor that of words, until a
chance reaches 0 or 1. So nearly all documents are decided without any error in
the totals, and only the last one or two of a source are rounded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmart.llm.text import binary, blocks
from cohortmart.session import ensure_checkpoint_dir

#: Documents that are decided together; each bucket leaves at most two to the next level.
BUCKET = 4_000
_TINY = 1e-9
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def count_words(documents: DataFrame) -> DataFrame:
    """doc_id, source and size (words between white space; null: 0) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            data, offsets = binary(batch.column(2))
            space = np.append(_SPACE[data], True)  # at the end of each text stands a space or another text
            last = ~space[:-1] & space[1:]
            last[offsets[1:][np.diff(offsets) > 0] - 1] = ~space[offsets[1:][np.diff(offsets) > 0] - 1]
            total = np.append(0, np.cumsum(last, dtype=np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(total[offsets[1:]] - total[offsets[:-1]])], ["doc_id", "source", "size"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("source").cast("string"), "text").mapInArrow(run, f"doc_id {kind}, source string, size long")


def source_targets(sizes: DataFrame, weights: Sequence[int], most: int) -> DataFrame:
    """Add target: the total size shared by weight, at most ``most`` times a source's size.

    ``sizes`` has one row per source (source, source_size and others). Sources in the order
    of their names, null last, take the weights in turn. What a source can't
    take goes to the others by weight. With sources sorted by the level at which
    they are full, running sums give the level of those that are not; the first
    that is not full has the right one, which is also the highest.
    """
    every = Window.partitionBy()
    turn = (F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumn("full", most * F.col("source_size"))
    by_level = every.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rest = F.sum("source_size").over(every) - F.coalesce(F.sum("full").over(before), F.lit(0))
    level = rest / F.sum("weight").over(after)
    levels = weighed.withColumn("level", F.when(level * F.col("weight") <= F.col("full"), level))
    target = F.least(F.col("full").cast("double"), F.max("level").over(every) * F.col("weight"))
    return levels.select(*sizes.columns, target.alias("target"))


def fly(sizes: list[int], chances: list[float], uniform: Sequence[float]) -> list[float]:
    """Move the chances until at most two lie between 0 and 1; both totals keep their expected value."""
    chances, open_, draw = list(chances), [], iter(uniform)
    for k in range(len(sizes)):
        if not _TINY < chances[k] < 1 - _TINY:
            chances[k] = float(round(chances[k]))
            continue
        open_.append(k)
        if len(open_) < 3:
            continue
        a, b, c = (sizes[x] for x in open_)
        way = (b - c, c - a, a - b) if not a == b == c else (1, -1, 0)
        up = min((1 - chances[x] if d > 0 else chances[x]) / abs(d) for x, d in zip(open_, way) if d)
        down = min((chances[x] if d > 0 else 1 - chances[x]) / abs(d) for x, d in zip(open_, way) if d)
        step = up if next(draw) * (up + down) < down else -down
        for x, d in zip(open_, way):
            chances[x] += step * d
            if not _TINY < chances[x] < 1 - _TINY:
                chances[x] = float(round(chances[x]))
        open_ = [x for x in open_ if 0 < chances[x] < 1]
    return chances


def land(sizes: list[int], chances: list[float]) -> list[float]:
    """Round the last open chances so that the words come as near as possible to their expected number."""
    open_ = [k for k, p in enumerate(chances) if 0 < p < 1]
    wanted = sum(sizes[k] * chances[k] for k in open_)
    off = lambda taken: (abs(sum(sizes[k] * x for k, x in zip(open_, taken)) - wanted), abs(sum(taken) - sum(chances[k] for k in open_)))
    out = list(chances)
    for k, x in zip(open_, min(product((0.0, 1.0), repeat=len(open_)), key=off)):
        out[k] = x
    return out


def _decide(units: DataFrame, seed: int) -> DataFrame:
    """One level: fly in every bucket, and land where it is the only one of its source."""

    def run(table: pa.Table) -> pa.Table:
        if not len(table):
            return table
        # Long documents first, so that short ones are left to be rounded.
        table = table.sort_by([("size", "descending"), ("draw", "ascending"), ("doc_id", "ascending")])
        sizes, chances = table["size"].to_pylist(), table["chance"].to_pylist()
        key = "|".join(str(table[c][0].as_py()) for c in ("source", "bucket", "buckets"))
        uniform = np.random.default_rng([seed, zlib.crc32(key.encode("utf-8"))]).random(len(sizes))
        found = fly(sizes, chances, uniform.tolist())
        found = land(sizes, found) if table["buckets"][0].as_py() == 1 else found
        return table.set_column(table.schema.get_field_index("chance"), "chance", pa.array(found))

    return units.groupBy("source", "bucket").applyInArrow(run, units.schema)


def mix_sources(documents: DataFrame, weights: Sequence[int] = (1, 2, 3), most: int = 3, seed: int = 42, bucket: int = BUCKET) -> DataFrame:
    """How often the mix takes each document, so that every source comes near its target.

    One row per input row: doc_id, source, size, source_size, target and copies
    (0 to ``most``). ``source_targets`` says how targets follow from the
    weights. The mix has as many words as the documents, and the same ones each
    time. Null texts have size 0; null is a source like any other; rows that
    repeat a doc_id are drawn one by one. Other columns are left out.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    counted = count_words(documents).checkpoint()
    sizes = counted.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    targets = source_targets(sizes, weights, most).withColumnRenamed("source", "of").checkpoint()
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.xxhash64(F.lit(seed), "doc_id", "size")
    joined = counted.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    units = joined.select(
        "doc_id", "source", "size", "source_size", "target", F.floor(ratio).alias("copies"), (ratio - F.floor(ratio)).alias("chance"),
        draw.alias("draw"), F.ceil(F.col("docs") / bucket).alias("buckets"),
    ).withColumn("bucket", F.pmod("draw", "buckets"))
    levels, most_buckets = [], units.agg(F.max("buckets")).first()[0] or 0
    while most_buckets:
        units = _decide(units, seed).checkpoint()
        levels.append(units.where("chance in (0, 1)"))
        # A tenth of a bucket's size is how many buckets meet at the next level, each with two documents at most.
        fan = max(bucket // 10, 2)
        most_buckets = 0 if most_buckets == 1 else -(-most_buckets // fan)
        units = units.where("chance not in (0, 1)").withColumn("bucket", F.floor(F.col("bucket") / fan)).withColumn("buckets", F.ceil(F.col("buckets") / fan))
    if not levels:
        levels = [units]
    every = levels[0]
    for level in levels[1:]:
        every = every.union(level)
    return every.select("doc_id", "source", "size", "source_size", "target", (F.col("copies") + F.col("chance")).cast("long").alias("copies"))
