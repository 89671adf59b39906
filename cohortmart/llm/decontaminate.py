"""Finding passages of benchmark items in documents, by a prefix-filtered join.

An item is cut into windows of consecutive words, and a window into shingles. A
document that holds a window holds every shingle of it. So a first pass over the
documents keeps only passages whose shingles all occur in items, as far as a
filter of fixed size can tell. Shingles are then ordered by how rare they are in
these passages, each window is joined through its rarest one alone, and the
window is compared word by word where its length and the shingle's position
place it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmart.llm.text import WORD_TABLE, blocks, utf8
from cohortmart.session import ensure_checkpoint_dir

#: Words of a shingle; shorter windows are one shingle.
SHINGLE = 5
#: Bits of the filter, a power of two: 8 MB, however many items there are. A fuller filter lets more passages through.
FILTER_BITS = 1 << 26

_RANDOM = np.random.default_rng(11)
_BYTES = _RANDOM.integers(1, 1 << 63, 256, np.uint64)
_BYTES[32] = 0
_PLACES = _RANDOM.integers(1, 1 << 63, 1024, np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The lower-case words of a block of texts: runs of ASCII digits, ASCII letters and characters beyond ASCII."""

    def __init__(self, column: pa.Array) -> None:
        data, offsets = utf8(column)
        self.text = data.tobytes().translate(WORD_TABLE)
        data = np.frombuffer(self.text, np.uint8)
        inside = data != 32
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        begins = offsets[:-1][np.diff(offsets) > 0]
        first[begins] = inside[begins]
        self.starts = np.flatnonzero(first)
        self.offsets = np.searchsorted(self.starts, offsets)  # the first word of each text
        self.hashes = np.zeros(0, np.uint64)
        if len(self.starts):
            lengths = np.diff(np.append(self.starts, len(data)))  # with what follows the word, which counts as 0
            place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            hashed = _BYTES[data[self.starts[0] :]] * _PLACES[place & 1023]
            self.hashes = np.add.reduceat(hashed, self.starts - self.starts[0])

    def between(self, a: int, b: int) -> list[str]:
        """Words a to b - 1."""
        if a >= b:
            return []
        held = self.text[self.starts[a] : self.starts[b] if b < len(self.starts) else None]
        return b" ".join(held.split()).decode("utf-8").split(" ")

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all shingles of ``width`` words, and whether each lies within one text."""
        n = max(len(self.hashes) - width + 1, 0)
        found = np.zeros(n, np.uint64)
        for k in range(width):
            found = (found ^ (found >> np.uint64(29))) * _STEP + self.hashes[k : k + n]
        text = np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))
        found = (found ^ (found >> np.uint64(32))) * _STEP
        return found ^ (found >> np.uint64(31)), text[:n] == text[width - 1 : width - 1 + n]


def _bits(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of a filter of ``size`` bits that stand for each hash."""
    return (hashes & np.uint64(size - 1)).astype(np.int64), (hashes >> np.uint64(65 - size.bit_length())).astype(np.int64)


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """item_id (as string, null: empty), width, words: every window of every item that has words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            held = Words(batch.column(1))
            lists = [held.between(a, b) for a, b in zip(held.offsets[:-1].tolist(), held.offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lists, pa.list_(pa.string()))], ["item_id", "words"])

    texts = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    split = texts.mapInArrow(run, "item_id string, words array<string>").where(F.size("words") > 0)
    first = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1))))
    cut = split.select("item_id", "words", first.alias("first")).select("item_id", F.slice("words", F.col("first"), window).alias("words"))
    return cut.select("item_id", F.least(F.size("words"), F.lit(SHINGLE)).alias("width"), "words")


def _filter(windows: DataFrame, size: int) -> tuple[np.ndarray, dict[int, int]]:
    """The filter of all item shingles, and per width the fewest shingles in a row that a window has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            held, widths = Words(batch.column(1)), batch.column(0).to_numpy()
            for width in np.unique(widths).tolist():
                hashes, inside = held.shingles(width)
                text = np.searchsorted(held.offsets, np.arange(len(hashes)), side="right") - 1
                places = np.unique(np.concatenate(_bits(hashes[inside & (widths[text] == width)], size)))
                yield pa.RecordBatch.from_arrays([pa.array(places)], ["bit"])

    texts = windows.select("width", F.array_join("words", " ").alias("text"))
    mask = F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))")
    words = texts.mapInArrow(run, "bit long").groupBy(F.shiftright("bit", 6).alias("at")).agg(mask.alias("mask"))
    held = words.toPandas()  # size / 64 rows at most
    bits = np.zeros(size // 64, np.int64)
    bits[held["at"].to_numpy(np.int64)] = held["mask"].to_numpy(np.int64)
    fewest = windows.groupBy("width").agg(F.min(F.size("words") - F.col("width") + 1)).collect()  # one row per width
    return bits.view(np.uint8), dict(map(tuple, fewest))


def suspect_passages(documents: DataFrame, bits: np.ndarray, fewest: dict[int, int]) -> DataFrame:
    """doc_id, n_words and the passages (width, place, words) in which enough shingles in a row pass the filter."""
    held_bits = documents.sparkSession.sparkContext.broadcast(bits)
    passage = pa.struct([("width", pa.int32()), ("place", pa.int64()), ("words", pa.list_(pa.string()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = held_bits.value
        known = lambda places: (bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1 > 0
        for batch in blocks(batches):
            held = Words(batch.column(1))
            rows: list[list] = [[] for _ in range(batch.num_rows)]
            for width, least in fewest.items():
                hashes, inside = held.shingles(width)
                first, second = _bits(hashes, 8 * len(bits))
                hits = np.flatnonzero(known(first) & inside)
                hits = hits[known(second[hits])]
                # Shingles in a row: a new run begins after a gap, and where another text begins.
                text = np.searchsorted(held.offsets, hits, side="right") - 1
                begins = np.flatnonzero((np.diff(hits, prepend=-2) != 1) | (np.diff(text, prepend=-1) != 0))
                for a, b in zip(begins.tolist(), [*begins[1:].tolist(), len(hits)]):
                    if b - a >= least:
                        start = int(hits[a])
                        words = held.between(start, int(hits[b - 1]) + width)
                        rows[text[a]].append({"width": width, "place": start - int(held.offsets[text[a]]), "words": words})
            columns = [batch.column(0), pa.array(np.diff(held.offsets), pa.int64()), pa.array(rows, pa.list_(passage))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "passages"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, passages array<struct<width: int, place: long, words: array<string>>>"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def _shingle(k: Column) -> Column:
    return F.array_join(F.slice("words", k + 1, F.col("width")), " ")


def _places() -> Column:
    return F.sequence(F.lit(0), F.size("words") - F.col("width"))


def _pieces(passages: DataFrame, window: int) -> DataFrame:
    """row, width, shingle, its place in the document, and the words near it: where it stands there is ``at``."""

    def piece(k: Column) -> Column:
        first = F.greatest(k - window + F.col("width"), F.lit(0))
        near = F.slice("words", first + 1, 2 * window - F.col("width"))
        return F.struct(_shingle(k).alias("shingle"), (F.col("place") + k).alias("place"), (k - first).alias("at"), near.alias("near"))

    return passages.select("row", "width", F.explode(F.transform(_places(), piece)).alias("piece")).select("row", "width", "piece.*")


def _joined(spans: Column) -> Column:
    """Spans in order, with those that touch or overlap joined."""
    last = lambda done: F.try_element_at(done, F.lit(-1))
    longer = lambda done, x: F.concat(
        F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
        F.array(F.struct(last(done)["start"].alias("start"), F.greatest(last(done)["end"], x["end"]).alias("end"))),
    )
    none = F.expr("cast(array() as array<struct<start: long, end: long>>)")
    return F.aggregate(F.array_sort(spans), none, lambda done, x: F.when(
        (F.size(done) == 0) | (last(done)["end"] < x["start"]), F.concat(done, F.array(x))).otherwise(longer(done, x)))


def contaminated_passages(documents: DataFrame, items: DataFrame, window: int = 10, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Find every occurrence of ``window`` consecutive item words in every document.

    An item of fewer words is one window; one without words has none. One row
    per input row, whatever its doc_id: doc_id, n_words, spans (of hit words:
    start, end after the last; merged and in order) and item_ids (as strings,
    distinct and sorted). Null texts have no words; a null item_id is an empty
    string. Other columns are left out.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    windows = item_windows(items, window).checkpoint()
    marked = suspect_passages(documents, *_filter(windows, filter_bits)).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    pieces = _pieces(marked.select("row", F.explode("passages").alias("p")).select("row", "p.*"), window)
    # The rarest shingle of each window; a window with a shingle that no passage has cannot occur.
    counts = pieces.groupBy("width", "shingle").agg(F.count(F.lit(1)).alias("n"))
    distinct = windows.groupBy("width", "words").agg(F.collect_set("item_id").alias("items"))
    shingles = distinct.select("*", F.posexplode(F.transform(_places(), _shingle)).alias("offset", "shingle"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("rarest")
    ranked = shingles.join(counts, ["width", "shingle"], "left").groupBy("width", "words").agg(rarest, F.first("items").alias("items"))
    prefixes = ranked.where("rarest.n > 0").select("width", "rarest.shingle", "rarest.offset", F.col("words").alias("wanted"), "items").checkpoint()
    start, size = F.col("at") - F.col("offset"), F.size("wanted")
    fits = (start >= 0) & (start + size <= F.size("near"))
    same = F.when(fits, F.slice("near", F.greatest(start, F.lit(0)) + 1, size) == F.col("wanted"))
    first = F.col("place") - F.col("offset")
    found = pieces.join(prefixes, ["width", "shingle"]).where(same).select(
        "row", F.struct(first.alias("start"), (first + size).alias("end")).alias("span"), "items")
    by_row = found.groupBy("row").agg(F.collect_set("span").alias("spans"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    none = F.expr("cast(array() as array<struct<start: long, end: long>>)")
    return marked.select("row", "doc_id", "n_words").join(by_row, "row", "left").select(
        "doc_id", "n_words", F.coalesce(_joined(F.col("spans")), none).alias("spans"),
        F.coalesce(F.array_sort("items"), F.array().cast("array<string>")).alias("item_ids"),
    )
