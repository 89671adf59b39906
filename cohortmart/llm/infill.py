"""Fill-in-the-middle examples: texts cut in three and put together in another order.

Cuts fall between words. The places between words of a whole block of texts
form one rising list, which a learned index stands for: straight lines with a
bounded error, and for each place the small distance from its line. A cut is
predicted from its line and then corrected exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmart.llm.text import blocks, utf8

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Longest distance between a place and its line, in bytes.
ERROR = 127
#: Places that a line stands for at first; lines with a larger error are halved.
RUN = 1024

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


@dataclass
class RankIndex:
    """Maps the rank of a value in a rising list to the value."""

    starts: np.ndarray  # first rank of each line
    bases: np.ndarray
    slopes: np.ndarray
    residuals: np.ndarray  # per rank, value minus prediction

    def predict(self, ranks: np.ndarray) -> np.ndarray:
        line = np.searchsorted(self.starts, ranks, side="right") - 1
        return self.bases[line] + np.floor(self.slopes[line] * (ranks - self.starts[line])).astype(np.int64)

    def at(self, ranks: np.ndarray) -> np.ndarray:
        return self.predict(ranks) + self.residuals[ranks]


def fit_ranks(values: np.ndarray) -> RankIndex:
    """Lines from the first to the last value of each run, halved until no value is over ``ERROR`` away."""
    residuals = np.zeros(len(values), np.int8)
    starts = np.arange(0, len(values), RUN)
    ends = np.append(starts[1:], len(values))[: len(starts)]
    done = []
    while len(starts):
        length = ends - starts
        slopes = (values[ends - 1] - values[starts]) / np.maximum(length - 1, 1)
        first = np.cumsum(length) - length
        inner = np.arange(length.sum()) - np.repeat(first, length)
        ranks = np.repeat(starts, length) + inner
        off = values[ranks] - np.repeat(values[starts], length) - np.floor(np.repeat(slopes, length) * inner).astype(np.int64)
        fits = np.maximum.reduceat(np.abs(off), first) <= ERROR
        good = np.repeat(fits, length)
        residuals[ranks[good]] = off[good]
        done.append((starts[fits], values[starts[fits]], slopes[fits]))
        starts, ends = starts[~fits], ends[~fits]
        middle = (starts + ends) // 2
        starts, ends = np.concatenate([starts, middle]), np.concatenate([middle, ends])
    if not done:
        return RankIndex(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), residuals)
    starts, bases, slopes = (np.concatenate(part) for part in zip(*done))
    order = np.argsort(starts)
    return RankIndex(starts[order], bases[order], slopes[order], residuals)


def word_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where tokens end: after each word (the space before it included), and after space that ends a text."""
    ends = ~_SPACE[data]
    ends[:-1] &= _SPACE[data[1:]]
    ends[offsets[1:][np.diff(offsets) > 0] - 1] = True
    return np.flatnonzero(ends) + 1


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(documents: DataFrame, percent: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """Turn ``percent`` of the texts into fill-in-the-middle examples.

    One row per input row: doc_id, n (words), form, prefix_chars, middle_chars
    (null if plain) and output. Form ``psm`` puts prefix, suffix and middle
    behind their marks in this order; ``spm``, which ``suffix_first`` percent of
    the examples take, begins with the suffix; ``plain`` leaves the text as it
    is. Empty texts and those that contain a mark stay plain; null counts as
    empty. Rows that repeat a doc_id draw alike. Other columns are left out.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    h1, h2, h3, h4 = draws(F.col("doc_id"), seed)
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = F.when((text == "") | marked | (h3 % 100 >= percent), "plain").when(h4 % 100 < suffix_first, "spm").otherwise("psm")
    drawn = documents.select("doc_id", text.alias("text"), form.alias("form"), h1.alias("h1"), h2.alias("h2"))
    marks = {"psm": (PREFIX, 0, SUFFIX, 2, MIDDLE, 1), "spm": (SUFFIX, 2, PREFIX, 0, MIDDLE, 1)}
    marks = {name: [x.encode() if isinstance(x, str) else x for x in order] for name, order in marks.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            data, offsets = utf8(batch.column(1))
            ends = word_ends(data, offsets)
            first = np.searchsorted(ends, offsets[:-1], side="right")
            n = np.searchsorted(ends, offsets[1:], side="right") - first
            index = fit_ranks(ends)
            held, forms = data.tobytes(), batch.column(2).to_pylist()
            cut = np.flatnonzero(np.array([form != "plain" for form in forms], bool))
            ranks = np.sort(np.stack([batch.column(k).to_numpy()[cut] % (n[cut] + 1) for k in (3, 4)]), axis=0)
            # Rank 0 is the start of the text, which no token ends at.
            places = np.where(ranks > 0, index.at(first[cut] + np.maximum(ranks, 1) - 1), offsets[cut])
            output = [held[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            chars: list[list] = [[None] * len(forms), [None] * len(forms)]
            for row, a, b in zip(cut.tolist(), *places.tolist()):
                parts = held[offsets[row] : a], held[a:b], held[b : offsets[row + 1]]
                output[row] = b"".join(parts[x] if isinstance(x, int) else x for x in marks[forms[row]])
                chars[0][row], chars[1][row] = len(parts[0].decode("utf-8")), len(parts[1].decode("utf-8"))
            columns = [batch.column(0), pa.array(n, pa.int64()), batch.column(2), *(pa.array(x, pa.int64()) for x in chars)]
            columns.append(pa.array(output, pa.binary()).cast(pa.string()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return drawn.mapInArrow(run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)  # the first is empty
    at = lambda k: F.get(parts, F.lit(k))
    return F.when(form == "psm", F.concat(at(1), at(3), at(2))).when(form == "spm", F.concat(at(2), at(3), at(1))).otherwise(output)
