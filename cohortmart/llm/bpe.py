"""Byte-pair encoding and decoding of whole texts with a published word-level vocabulary.

The vocabulary file is the JSON form read by the ``tokenizers`` library, with
a byte-level alphabet, an end-of-word suffix and no decoder. Texts are split
at white space; each distinct chunk is encoded once per task and remembered.
New chunks are merged together: the symbols of all their words stand in one
flat array, and every round merges the lowest-ranked pair of each word, found
by binary search over the sorted pair keys.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers, pre_tokenizers

from cohortmart.llm.text import blocks

#: Unicode white space. str.split() would also split at the control characters 1C to 1F.
WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_SEPARATORS = re.compile("[\x1c-\x1f]")
#: Beyond the Latin letters, letters, cases and marks depend on the version of Unicode.
_VERSIONED = re.compile("[^\x00-\u024f]")
#: Chunks a task remembers before it starts afresh.
REMEMBERED = 1_000_000
_NO_RANK = np.iinfo(np.int64).max


@dataclass
class Vocabulary:
    """Lookup arrays of one vocabulary; a few MB, the same for any amount of text."""

    tokens: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    pair_ids: np.ndarray
    inner: np.ndarray
    final: np.ndarray
    special: dict[str, int]
    pattern: str


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself, or the next free one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def load_vocabulary(path: str) -> Vocabulary:
    """Read a vocabulary file on the calling machine."""
    with open(path, encoding="utf-8") as file:
        held = json.load(file)
    model, ids = held["model"], dict(held["model"]["vocab"])
    suffix = model["end_of_word_suffix"]
    special = {x["content"]: x["id"] for x in held["added_tokens"]}
    size = max([*ids.values(), *special.values()]) + 1
    tokens = np.full(size, "", object)
    for token, i in [*ids.items(), *special.items()]:
        tokens[i] = token
    pairs = [x if isinstance(x, list) else x.split(" ") for x in model["merges"]]
    keys = np.array([ids[a] * size + ids[b] for a, b in pairs], np.int64)
    order = np.argsort(keys, kind="stable")
    letters = _byte_letters()
    return Vocabulary(
        tokens=tokens,
        pair_keys=keys[order],
        pair_ranks=order.astype(np.int64),
        pair_ids=np.array([ids[a + b] for a, b in pairs], np.int64)[order],
        inner=np.array([ids[x] for x in letters], np.int64),
        final=np.array([ids[x + suffix] for x in letters], np.int64),
        special=special,
        pattern=held["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"],
    )


def merge_words(data: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of non-empty words, one after the other, and the number of ids of each word.

    ``data`` holds the UTF-8 bytes of all words. A round merges the lowest-ranked
    pair of every word, wherever it stands in the word; words without a known pair are done.
    """
    ends = np.cumsum(lengths) - 1
    symbols = vocabulary.inner[data]
    symbols[ends] = vocabulary.final[data[ends]]
    owner = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    size, last = len(vocabulary.tokens), len(vocabulary.pair_keys) - 1
    found = np.full(len(symbols), -1, np.int64)  # of the pair that begins at each symbol
    ranks = np.full(len(symbols), _NO_RANK)

    def search(at: np.ndarray) -> None:
        pairs = at[(at >= 0) & (at < len(symbols) - 1)]
        keys = symbols[pairs] * size + symbols[pairs + 1]
        place = np.minimum(np.searchsorted(vocabulary.pair_keys, keys), last)
        known = (vocabulary.pair_keys[place] == keys) & (owner[pairs] == owner[pairs + 1])
        found[pairs], ranks[pairs] = place, np.where(known, vocabulary.pair_ranks[place], _NO_RANK)

    search(np.arange(len(symbols)))
    done_symbols, done_owner = [], []
    while len(symbols):
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        best = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.append(first, len(owner))))
        going = best != _NO_RANK
        if not going.all():
            done_symbols.append(symbols[~going])
            done_owner.append(owner[~going])
            symbols, owner, ranks, best, found = symbols[going], owner[going], ranks[going], best[going], found[going]
        hits = np.flatnonzero(ranks == best)
        # In a run such as "aaa" the pairs overlap: from the left, every second one merges.
        place = np.arange(len(hits))
        run = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) != 1, place, 0))
        hits = hits[(place - run) % 2 == 0]
        symbols[hits] = vocabulary.pair_ids[found[hits]]
        keep = np.ones(len(symbols), bool)
        keep[hits + 1] = False
        symbols, owner, ranks, found = symbols[keep], owner[keep], ranks[keep], found[keep]
        merged = hits - np.arange(len(hits))
        ranks[merged] = _NO_RANK
        search(np.concatenate([merged, merged - 1]))
    symbols, owner = np.concatenate([*done_symbols, symbols]), np.concatenate([*done_owner, owner])
    return symbols[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(lengths))


class _Numbers(dict):
    """Numbers chunks in the order in which they are first met."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, chunk: str) -> int:
        self[chunk] = number = len(self)
        self.new.append(chunk)
        return number


class Encoder:
    """Encodes lists of texts; one per task, as it remembers the chunks it has met."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.pieces = regex.compile(vocabulary.pattern + "| ")
        # The normaliser and splitter that the vocabulary is published for, with their version of Unicode.
        self.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.splitter = pre_tokenizers.Split(Regex(vocabulary.pattern), "removed", invert=True)
        self.special = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbers()
        self.starts, self.counts, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _chunks(self, text: str) -> list[str]:
        if self.special is not None and "<|" in text:
            found = []
            for k, part in enumerate(self.special.split(text)):
                found += [part] if k % 2 else self._split(part)
            return found
        return self._split(text)

    @staticmethod
    def _split(text: str) -> list[str]:
        if _SEPARATORS.search(text):
            return [x for x in WHITE_SPACE.split(text) if x]
        return text.split()

    def _merged(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of chunks given by their words, with a space after each chunk, and the number of ids of each."""
        data = np.frombuffer("\n".join(pieces).encode("utf-8"), np.uint8)
        line = np.flatnonzero(data == 10)
        lengths = np.diff(np.concatenate([[-1], line, [len(data)]])) - 1
        space = np.fromiter((x == " " for x in pieces), bool, len(pieces))
        ids, sizes = merge_words(data[(data != 10) & (data != 32)], lengths[~space], self.vocabulary)
        return ids, np.diff(np.append(0, np.append(0, np.cumsum(sizes))[np.cumsum(~space)[space]]))

    def _learn(self) -> None:
        """Encode the chunks met for the first time."""
        special, new = self.vocabulary.special, self.numbers.new
        fixed = [k for k, x in enumerate(new) if x in special]
        versioned = [k for k, x in enumerate(new) if _VERSIONED.search(x)]
        apart = {*fixed, *versioned}
        text = " ".join("" if k in apart else x for k, x in enumerate(new)) if apart else " ".join(new)
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        parts = [self._merged(self.pieces.findall(text.lower() + " "))]  # words, and the spaces between chunks
        starts, counts = len(self.ids) + np.cumsum(parts[0][1]) - parts[0][1], parts[0][1]
        if versioned:
            split = [self.splitter.pre_tokenize_str(self.normalizer.normalize_str(new[k])) for k in versioned]
            parts.append(self._merged([piece for words in split for piece in (*(word for word, _ in words), " ")]))
            counts[versioned] = parts[1][1]
            starts[versioned] = len(self.ids) + len(parts[0][0]) + np.cumsum(parts[1][1]) - parts[1][1]
        ids = np.concatenate([self.ids, *(ids.astype(np.int32) for ids, _ in parts)])
        starts[fixed], counts[fixed] = len(ids) + np.arange(len(fixed)), 1
        self.ids = np.concatenate([ids, np.array([special[new[k]] for k in fixed], np.int32)])
        self.numbers.new = []
        self.starts, self.counts = np.append(self.starts, starts), np.append(self.counts, counts)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after the other, and the n+1 offsets of the texts."""
        if len(self.numbers) > REMEMBERED:
            self._forget()
        chunks, sizes = [], []
        for text in texts:
            found = self._chunks(text) if text else []
            chunks += found
            sizes.append(len(found))
        numbers = np.fromiter(map(self.numbers.__getitem__, chunks), np.int64, len(chunks))
        if self.numbers.new:
            self._learn()
        counts = self.counts[numbers]
        before = np.append(0, np.cumsum(counts))
        ids = self.ids[np.repeat(self.starts[numbers] - before[:-1], counts) + np.arange(before[-1])]
        return ids, before[np.append(0, np.cumsum(sizes, dtype=np.int64))]


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text of token ids: their tokens joined by spaces, special ones included."""
    return " ".join(vocabulary.tokens[ids].tolist())


def encode_decode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode every text and decode it again: doc_id, ids array<int>, decoded string.

    Null and empty texts have no ids and an empty decoded text. Each input row
    gives one row; repeated rows repeat. Other columns are left out.
    """
    held = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(held.value)
        for batch in blocks(batches):
            ids, offsets = encoder.encode(batch.column(1).to_pylist())
            decoded = [decode(ids[a:b], held.value) for a, b in zip(offsets[:-1], offsets[1:])]
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded string")
