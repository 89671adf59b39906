"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed letter trigrams weighted by TF-IDF and
scaled to length one. Each language is described by a few centroids, found by
clustering a bounded sample of its labelled texts; document frequencies are
counted over all labelled texts. The language of the centroid with the largest
cosine wins; farther than most of the language's own texts counts as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmart.llm.text import blocks, utf8

#: Hashed trigrams, a power of two.
FEATURES = 4096
#: Labelled texts per language, about, from which its centroids are formed.
SAMPLE = 400
CLUSTERS = 4
#: Share of a language's own sample that lies nearer than the rejection distance.
ACCEPTED = 0.99
UNKNOWN = "und"
_ROWS = 256
_LETTER = regex.compile(r"\p{L}")
#: ASCII letters in lower case and bytes beyond ASCII; everything else is a space.
_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)


def trigram_counts(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Counts of hashed trigrams, one row per text, for a few hundred texts at a time."""
    symbols = _LETTERS[data]
    before = np.concatenate([[np.uint32(32)], symbols[:-1]])[: len(symbols)]
    after = np.concatenate([symbols[1:], [np.uint32(32)]])[: len(symbols)]
    if len(symbols):
        starts = offsets[:-1][np.diff(offsets) > 0]
        before[starts] = 32
        after[offsets[1:][np.diff(offsets) > 0] - 1] = 32
    code = ((before << 16 | symbols << 8 | after) * np.uint32(2654435761)) >> np.uint32(32 - FEATURES.bit_length() + 1)
    blank = (symbols == 32) & ((before == 32) | (after == 32))
    for k in range(0, len(offsets) - 1, _ROWS):
        at = offsets[k : k + _ROWS + 1]
        rows = np.repeat(np.arange(len(at) - 1), np.diff(at))
        keep = ~blank[at[0] : at[-1]]
        held = rows[keep] * FEATURES + code[at[0] : at[-1]][keep]
        yield np.bincount(held, minlength=(len(at) - 1) * FEATURES).reshape(-1, FEATURES)


def vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """TF-IDF rows of length one; a row without trigrams stays zero."""
    held = np.log1p(counts, dtype=np.float32) * weights
    return held / np.maximum(np.linalg.norm(held, axis=1, keepdims=True), 1e-12)


def cluster(rows: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means from evenly spaced rows; rows come in a fixed order."""
    centres = rows[np.linspace(0, len(rows) - 1, min(k, len(rows))).astype(int)]
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = np.stack([rows[nearest == c].sum(axis=0) if (nearest == c).any() else centres[c] for c in range(len(centres))])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


@dataclass
class LanguageModel:
    """Weights, and per centroid its language and the least cosine that is accepted; a few hundred KB."""

    weights: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    accepted: np.ndarray

    def predict(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cosine = vectors(counts, self.weights) @ self.centroids.T
        best = cosine.argmax(axis=1)
        return best, np.clip(cosine[np.arange(len(best)), best], 0, 1)


def fit_languages(labelled: DataFrame, sample: int = SAMPLE, clusters: int = CLUSTERS) -> LanguageModel:
    """Learn from the text and non-null lang of ``labelled``; doc_id only decides who is in the sample."""
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(FEATURES, np.int64), 0
        for batch in blocks(batches):
            for counts in trigram_counts(*utf8(batch.column(0))):
                total += (counts > 0).sum(axis=0)
                texts += len(counts)
        held = np.append(total, texts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1), pa.int32()), pa.array(held)], ["feature", "n"])

    held = np.zeros(FEATURES + 1)
    for feature, n in labelled.select("text").mapInArrow(frequencies, "feature int, n long").groupBy("feature").agg(F.sum("n")).collect():
        held[feature] = n
    weights = np.log((1 + held[-1]) / (1 + held[:-1])).astype(np.float32) + 1

    def centres(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("order").combine_chunks()
        text = rows.column("text").combine_chunks()
        made = vectors(np.concatenate([*trigram_counts(*utf8(text))]), weights)
        found = cluster(made, clusters)
        cosine = made @ found.T
        least = float(np.quantile(cosine.max(axis=1), 1 - ACCEPTED))
        flat = pa.array(found.astype(np.float32).ravel())
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * FEATURES, pa.int32()), flat)
        return pa.table({"lang": [key[0].as_py()] * len(found), "centroid": lists, "accepted": [least] * len(found)})

    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    order = F.xxhash64(F.lit(5), "doc_id")
    chosen = (
        labelled.withColumn("order", order).join(F.broadcast(sizes), "lang")  # one row per language
        .where(F.pmod("order", F.lit(1_000_003)) * F.col("n") < sample * 1_000_003)
        .select("lang", "text", "order")
    )
    rows = chosen.groupBy("lang").applyInArrow(centres, "lang string, centroid array<float>, accepted double").collect()
    rows = sorted(rows, key=lambda row: row.lang)
    centroids = np.array([row.centroid for row in rows], np.float32).reshape(-1, FEATURES)
    return LanguageModel(weights, [row.lang for row in rows], centroids, np.array([row.accepted for row in rows]))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict from the text alone: doc_id, lang_pred, score (cosine, 0 to 1), rejected.

    lang_pred is ``und``, with score 0, where a text is null or has no letter,
    and everywhere if the model has no language. A rejected text still names
    its nearest language. Ties go to the language that sorts first. One row per
    input row; other columns are left out.
    """
    held = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        for batch in blocks(batches):
            letters = np.array([bool(x and _LETTER.search(x)) for x in batch.column(1).to_pylist()])
            letters &= bool(model.languages)
            best, score = np.zeros(len(letters), int), np.zeros(len(letters))
            if letters.any():
                found = [model.predict(counts) for counts in trigram_counts(*utf8(batch.column(1)))]
                best, score = (np.concatenate([x[k] for x in found]) for k in (0, 1))
            names = [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters)]
            score = np.where(letters, score, 0).astype(np.float64)
            rejected = ~letters | (score < (model.accepted[best] if model.languages else 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(score), pa.array(rejected)], ["doc_id", "lang_pred", "score", "rejected"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, rejected boolean")
