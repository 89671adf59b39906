"""Text quality by the perplexity of a language model trained on trusted text.

The model is an interpolated n-gram model with modified Kneser-Ney smoothing
over pairs of words. A word that no trusted text holds is spelled: a second
model of the same kind, over classes of UTF-8 bytes, gives its probability. That
model also reads every text on its own, and the surprise of a text is the mean
of both: words tell topics and wording, letters tell shouting and stray signs.

What words contribute is a sum over words and word pairs, so one join of these
with the model, sharded by word or pair, scores every document. Only a fixed
number of the most frequent ones, which would be hot keys, is looked up inside
the tasks. A document is rejected if its perplexity is above that of nearly all
trusted texts of its language that the model has not seen.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmart.llm.text import blocks, sums, utf8
from cohortmart.session import ensure_checkpoint_dir, new_run_dir

ORDER = 4
CLASSES = 48
#: Word pairs seen less often in trusted texts are left to the second word alone.
KEPT = 3
#: Most frequent words and pairs that every task holds: 12 MB at most. Those seen KEPT times or less are always joined.
FREQUENT = 1 << 20
#: Bits of the filter of all words and pairs of the model: 8 MB. A fuller filter sends more rows into the join.
FILTER_BITS = 1 << 26
#: Word pairs gathered in a task before they are passed on.
GATHERED = 4_000_000
#: Bytes of text handled at once inside a task; working arrays are up to 50 times as large.
BLOCK = 1 << 20
#: One trusted text in so many sets the thresholds instead of training the model.
HELD_OUT = 4
#: With so many held-out texts, a language's own quantile counts as much as the spread in all languages.
SETTLED = 200
#: Symbols of average trusted text added to each document, so that a few odd letters don't decide.
PRIOR = 100
#: Share of trusted texts that must pass.
PASSING = 0.995


def _class(b: int) -> int:
    """Small letters, '.', ',' and white space stand for themselves; 0 is the start of a text."""
    letter = chr(b)
    if letter in string.ascii_lowercase:
        return 1 + b - 97
    if letter in string.ascii_uppercase:
        return 27
    if letter in string.digits:
        return 28
    if letter in " \n.,'-":
        return 29 + " \n.,'-".index(letter)
    if b < 128:
        return 35 + b % 5
    return 40 + b % 6 if b < 192 else 46 + b % 2


SYMBOLS = np.array([_class(b) for b in range(256)], np.int64)

SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
#: N-grams of letters are counted beside word pairs, from this number on.
LETTERS = 1 << 62
_RANDOM = np.random.default_rng(3)
_BYTES = _RANDOM.integers(1, 1 << 63, 256, np.uint64)
_PLACES = _RANDOM.integers(1, 1 << 63, 1024, np.uint64) | np.uint64(1)


def ngrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The n-gram that ends at each byte, as a number; before a text stand start symbols."""
    symbols = SYMBOLS[data]
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    codes = symbols.copy()
    for back in range(1, ORDER):
        earlier = np.concatenate([np.zeros(back, np.int64), symbols])[: len(symbols)]
        codes += np.where(place >= back, earlier, 0) * CLASSES**back
    return codes


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts, each with one space after it; the n+1 offsets of words, and those of texts in words."""
    data, offsets = utf8(column)
    inside = ~SPACES[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][np.diff(offsets) > 0]
    first[begins] = inside[begins]
    word = np.cumsum(first)[inside] - 1  # of each letter
    starts = np.flatnonzero(first)
    sizes = np.bincount(word, minlength=len(starts)) + 1
    spelled = np.full(sizes.sum(), 32, np.uint8)
    spelled[np.arange(len(word)) + word] = data[inside]
    return spelled, np.append(0, np.cumsum(sizes)), np.searchsorted(starts, offsets)


def word_keys(spelled: np.ndarray, at: np.ndarray) -> np.ndarray:
    """31 bits of a hash per word, never 0; rare words that share them count as one word."""
    if len(at) == 1:
        return np.zeros(0, np.int64)
    place = np.arange(len(spelled)) - np.repeat(at[:-1], np.diff(at))
    mixed = np.add.reduceat(_BYTES[spelled] * _PLACES[place & 1023], at[:-1])
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return np.maximum((mixed >> np.uint64(33)).astype(np.int64), 1)


def sequences(keys: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text that has any, with 0 for its border before them, and the text of each."""
    sizes = np.diff(texts)
    return np.insert(keys, texts[:-1][sizes > 0], 0), np.repeat(np.arange(len(sizes)), sizes + (sizes > 0))


def word_pairs(line: np.ndarray) -> np.ndarray:
    """Each word or border with what follows it, as a number."""
    return (line << 31) | np.append(line[1:], 0)[: len(line)]


def count_grams(texts: DataFrame) -> DataFrame:
    """gram and its count n over every text: word pairs, and n-grams of letters, which begin at LETTERS."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, parts = np.zeros(CLASSES**ORDER, np.int64), []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            grams, counts = (np.concatenate(column) for column in zip(*parts))
            order = np.argsort(grams)
            grams = grams[order]
            first = np.flatnonzero(np.diff(grams, prepend=-1))
            return grams[first], np.add.reduceat(counts[order], first) if len(first) else counts

        def rows(grams: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
            for k in range(0, len(grams), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(grams[k : k + 100_000]), pa.array(counts[k : k + 100_000])], ["gram", "n"])

        for batch in blocks(batches, limit=BLOCK):
            spelled, at, of = words(batch.column(0))
            grams, counts = np.unique(ngrams(spelled, at[of]), return_counts=True)
            letters[grams] += counts
            parts.append(np.unique(word_pairs(sequences(word_keys(spelled, at), of)[0]), return_counts=True))
            if sum(len(g) for g, _ in parts) > 2 * GATHERED:
                parts = [merged()]
                if len(parts[0][0]) > GATHERED:
                    yield from rows(*parts.pop())
        if parts:
            yield from rows(*merged())
        found = np.flatnonzero(letters)
        yield from rows(found + LETTERS, letters[found])

    return texts.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def discounts_of(*sizes: int | None) -> list[float]:
    """What is taken off the counts 1, 2 and 3 or more, if so many n-grams occur once, twice, 3 and 4 times."""
    n1, n2, n3, n4 = (max(n or 0, 1) for n in sizes)
    y = n1 / (n1 + 2 * n2)
    return [min(max(d, 0.1), i) for i, d in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3))]


def smoothed(counts: DataFrame) -> DataFrame:
    """Interpolated modified Kneser-Ney probabilities from the counts of the longest n-grams.

    Rows (length, kind, gram, p): kind ``gram`` gives the probability of an
    n-gram's last symbol after the others, kind ``context`` the weight that a
    context leaves to the shorter n-gram.
    """
    levels = {ORDER: counts}
    for k in range(ORDER - 1, 0, -1):  # shorter ones count the different symbols before them
        levels[k] = levels[k + 1].select((F.col("gram") % CLASSES**k).alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    lower, parts = None, []
    for k in range(1, ORDER + 1):
        level = levels[k]
        discounts = discounts_of(*level.agg(*[F.sum((F.col("n") == i).cast("long")) for i in (1, 2, 3, 4)]).first())
        off = F.when(F.col("n") == 1, discounts[0]).when(F.col("n") == 2, discounts[1]).otherwise(discounts[2])
        level = level.select("gram", F.floor(F.col("gram") / CLASSES).alias("context"), "n", off.alias("off"))
        contexts = level.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("left"))
        shorter = F.col("gram") % CLASSES ** (k - 1)
        joined = level.join(contexts, "context").withColumn("suffix", shorter)
        if lower is None:
            joined = joined.withColumn("below", F.lit(1 / CLASSES))
        else:
            joined = joined.join(lower.select(F.col("gram").alias("suffix"), F.col("p").alias("below")), "suffix")
        lower = joined.select("gram", ((F.col("n") - F.col("off")) / F.col("total") + F.col("left") * F.col("below")).alias("p")).checkpoint()
        parts.append(lower.select(F.lit(k).alias("length"), F.lit("gram").alias("kind"), "gram", "p"))
        parts.append(contexts.select(F.lit(k).alias("length"), F.lit("context").alias("kind"), F.col("context").alias("gram"), F.col("left").alias("p")))
    every = parts[0]
    for part in parts[1:]:
        every = every.union(part)
    return every


def surprise_table(model: DataFrame) -> np.ndarray:
    """-log2 p of every possible n-gram, unseen ones included; 48**4 numbers at most."""
    rows = model.toArrow().to_pandas()
    table = np.full(1, 1 / CLASSES)
    for k in range(1, ORDER + 1):
        held = rows[rows["length"] == k]
        left = np.ones(CLASSES ** (k - 1))
        contexts = held[held["kind"] == "context"]
        left[contexts["gram"].to_numpy(np.int64)] = contexts["p"]
        table = np.repeat(left, CLASSES) * np.tile(table, CLASSES)
        grams = held[held["kind"] == "gram"]
        table[grams["gram"].to_numpy(np.int64)] = grams["p"]
    return -np.log2(np.maximum(table, 1e-12)).astype(np.float32)


def stored(rows: DataFrame) -> DataFrame:
    """The rows, written below the shared folder as a table and read back; smaller than a checkpoint."""
    path = new_run_dir(rows.sparkSession, "quality")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _first() -> Column:
    return F.shiftright("gram", 31)


def _second() -> Column:
    return F.col("gram").bitwiseAND((1 << 31) - 1)


def summed(counts: DataFrame) -> DataFrame:
    """What the models need of the counts: n-grams of letters, word pairs seen KEPT times or more, and words.

    A word, numbered -1 - key, has the count n of what follows it, how many of
    its pairs occur ``one`` time or ``two``, and how many words stand ``before`` it.
    """
    names, n, no = ("n", "one", "two", "before"), F.col("n"), F.lit(0)
    part = lambda gram, *values: F.struct(gram.alias("gram"), *(v.cast("long").alias(c) for c, v in zip(names, values)))
    itself = part(F.col("gram"), n, no, no, no)
    of_words = part(-1 - _first(), n, n == 1, n == 2, no), part(-1 - _second(), no, no, no, F.lit(1))
    parts = F.when(F.col("gram") >= LETTERS, F.array(itself)).when(n >= KEPT, F.array(*of_words, itself)).otherwise(F.array(*of_words))
    return counts.select(F.explode(parts).alias("part")).select("part.*").groupBy("gram").agg(*(F.sum(c).alias(c) for c in names))


def letter_model(counts: DataFrame) -> np.ndarray:
    """The surprise table of the letters in ``counts``; uniform if there are none."""
    letters = counts.where(F.col("gram") >= LETTERS)
    return surprise_table(smoothed(letters.select((F.col("gram") - LETTERS).alias("gram"), "n")))


def word_model(sums: DataFrame) -> tuple[DataFrame, float]:
    """gram, n and weight of every word and frequent pair, and the bits that announce a spelled word.

    Weights are log2 of factors. A word, numbered -1 - key, has its share of all
    words, times what it leaves to words that don't usually follow it. A pair
    has the factor by which it is likelier than that.
    """
    first, second, n = _first(), _second(), F.col("n")
    held, pairs = sums.where("gram < 0"), sums.where(F.col("gram").between(0, LETTERS - 1))
    times = lambda c, k: F.sum((F.col(c) == k).cast("long"))
    *sizes, n1, n2, total = held.agg(*(times("before", k) for k in (1, 2, 3, 4)), F.sum("one"), F.sum("two"), F.sum("before")).first()
    off, total = discounts_of(*sizes), total or 1
    taken = F.when(F.col("before") == 1, off[0]).when(F.col("before") == 2, off[1]).otherwise(off[2])
    announced = -math.log2((held.agg(F.sum(taken)).first()[0] or 1) / total)
    stays = n - discounts_of(n1, n2, *pairs.agg(times("n", 3), times("n", 4)).first())[2]
    kept = pairs.groupBy((-1 - first).alias("gram")).agg(F.sum(stays).alias("kept"))
    left = 1 - F.coalesce("kept", F.lit(0)) / n
    held = stored(held.join(kept, "gram", "left").select("gram", "n", ((F.col("before") - taken) / total).alias("share"), left.alias("left")))
    context = held.select(F.col("gram").alias("first"), F.col("n").alias("total"), "left")
    word = held.select(F.col("gram").alias("second"), "share")
    likelier = pairs.select("gram", "n", (-1 - first).alias("first"), (-1 - second).alias("second")).join(context, "first").join(word, "second")
    factor = 1 + stays / F.col("total") / (F.col("left") * F.col("share"))
    alone = held.select("gram", "n", F.log2(F.col("share") * F.col("left")).alias("weight"))
    return stored(alone.union(likelier.select("gram", "n", F.log2(factor).alias("weight")))), announced


def frequent_and_rare(model: DataFrame) -> tuple[np.ndarray, np.ndarray, DataFrame]:
    """At most FREQUENT of the commonest grams, sorted, with their weights; and the others.

    However small the model, its rare grams stay out of the tasks, so the rows
    that are joined grow with the texts and the model never moves as a whole.
    """
    level = F.floor(8 * F.log2("n"))
    sizes = model.where(F.col("n") > KEPT).groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()  # 512 rows at most
    room, lowest = FREQUENT, math.inf
    for row in sizes:
        room -= row["count"]
        if room < 0:
            break
        lowest = row["level"]
    held = model.where(level >= lowest).select("gram", F.col("weight").cast("float")).toArrow().sort_by("gram")
    return held["gram"].to_numpy(), held["weight"].to_numpy(), model.where(level < lowest)


def texts_of(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id and text of the documents named by ``ids``.

    A bit per id, in FILTER_BITS / 64 rows at most, tells most other texts
    before any text is shuffled.
    """
    bit = F.xxhash64("doc_id").bitwiseAND(FILTER_BITS - 1)
    word, mask = F.shiftright(bit, 6), F.expr("shiftleft(1L, cast(xxhash64(doc_id) & 63 as int))")
    held = ids.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("mask"))
    texts = documents.select("doc_id", "text")
    likely = texts.join(F.broadcast(held), (word == F.col("word")) & (F.col("mask").bitwiseAND(mask) != 0), "left_semi")
    # The ids are few bytes beside the texts: they are hashed, the texts needn't be sorted.
    return likely.join(ids.hint("shuffle_hash"), "doc_id", "left_semi")


def _places(gram: Column) -> tuple[Column, Column]:
    return gram.bitwiseAND(FILTER_BITS - 1), F.shiftright(gram, 17).bitwiseAND(FILTER_BITS - 1)


def filter_of(grams: DataFrame) -> np.ndarray:
    """A filter of FILTER_BITS bits that lets every one of ``grams`` through."""
    bits = grams.select(F.explode(F.array(*_places(F.col("gram")))).alias("bit"))
    mask = F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))")
    held = bits.groupBy(F.shiftright("bit", 6).alias("at")).agg(mask.alias("mask")).toArrow()  # FILTER_BITS / 64 rows at most
    found = np.zeros(FILTER_BITS // 64, np.int64)
    found[held["at"].to_numpy()] = held["mask"].to_numpy()
    return found.view(np.uint8)


def surprises(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """doc_id, lang, n_symbols and bits (the total surprise) of every whole text, by models of all trusted texts."""
    counts = stored(summed(count_grams(trusted)))
    table = letter_model(counts)
    model, announced = word_model(counts)
    grams, weights, rare = frequent_and_rare(model)
    held = documents.sparkSession.sparkContext.broadcast((table, grams, weights, filter_of(rare)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, known, weights, passing = held.value
        passes = lambda bit: (passing[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 > 0
        for batch in blocks(batches, limit=BLOCK):
            spelled, at, texts = words(batch.column(3))
            line, of = sequences(word_keys(spelled, at), texts)
            own = np.zeros(len(line))
            letters = sums(table[ngrams(spelled, at[texts])], at)
            own[line > 0] = np.round((letters + announced) * 1024) / 1024  # short numbers take less room in the shuffle
            found, own, of = np.concatenate([-1 - line, word_pairs(line)]), np.append(own, np.zeros(len(line))), np.append(of, of)
            place = np.minimum(np.searchsorted(known, found), max(len(known) - 1, 0))
            hit = known[place] == found if len(known) else np.zeros(len(found), bool)
            bits = own.copy()
            bits[hit] = -weights[place[hit]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(-(1 << 40) - batch.column(0).to_numpy()), pa.nulls(batch.num_rows, pa.int64()),
                 pa.array(np.bincount(of, bits, batch.num_rows).astype(np.float64)), pa.array(np.diff(at[texts])), pa.array(sums(letters, texts))], names)
            rest = np.flatnonzero(~hit)
            rest = rest[passes(found[rest] & (FILTER_BITS - 1))]
            rest = rest[passes((found[rest] >> 17) & (FILTER_BITS - 1))]
            by_text = pa.table({"of": of[rest], "gram": found[rest], "own": own[rest]}).group_by(["of", "gram"], use_threads=False)
            for part in by_text.aggregate([([], "count_all"), ("own", "sum")]).to_batches(max_chunksize=100_000):
                none = [pa.nulls(part.num_rows, batch.column(k).type) for k in (1, 2)]
                columns = {name: part.column(part.schema.get_field_index(name)) for name in part.schema.names}
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(columns["of"]), *none, columns["gram"], columns["count_all"], columns["own_sum"], pa.nulls(part.num_rows, pa.int64()), pa.nulls(part.num_rows, pa.float64())], names)

    names = ["row", "doc_id", "lang", "gram", "n", "bits", "n_symbols", "letter_bits"]
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("lang").cast("string"), "text")
    parts = texts.mapInArrow(run, f"row long, doc_id {kind}, lang string, gram long, n long, bits double, n_symbols long, letter_bits double")
    # A text's own row has a gram that no other has. The others correct what was taken for unknown.
    change = F.when(F.col("n").isNull(), F.col("bits")).when(F.col("weight").isNotNull(), -F.col("weight") * F.col("n") - F.col("bits")).otherwise(0.0)
    rare = rare.select("gram", F.col("weight").cast("float").cast("double").alias("weight"))  # as exact as those in the tasks
    joined = parts.join(rare, "gram", "left").select("row", "doc_id", "lang", "n_symbols", "letter_bits", change.alias("bits"))
    return joined.groupBy("row").agg(*(F.max(c).alias(c) for c in ("doc_id", "lang", "n_symbols")), ((F.sum("bits") + F.max("letter_bits")) / 2).alias("bits"))


def classify_quality(documents: DataFrame, trusted_ids: DataFrame, passing: float = PASSING) -> DataFrame:
    """Score every document against the documents named by ``trusted_ids`` (doc_id).

    One row per input row: doc_id, lang, perplexity, threshold, accepted. The
    threshold lets the share ``passing`` pass of those trusted texts of the same
    lang, null lang included, that the model has not seen. With few of them it
    moves towards their mean plus the spread of such texts in all languages, so a
    few texts never decide alone. A lang without them takes the threshold of all;
    with fewer than two in all, everything is accepted. Null and empty texts
    have average perplexity. Rows that repeat a doc_id are scored alike. Other
    columns are left out.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    trusted_ids = trusted_ids.select(F.col("doc_id").cast(documents.schema["doc_id"].dataType)).where("doc_id is not null").distinct()
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    scored = surprises(documents, texts_of(documents, trusted_ids.where(~held_out))).checkpoint()
    known = scored.join(trusted_ids.where(held_out), "doc_id", "left_semi")
    usual = known.agg(F.sum("bits") / F.sum("n_symbols")).first()[0] or 0.0
    perplexity = F.pow(F.lit(2.0), (F.col("bits") + PRIOR * usual) / (F.col("n_symbols") + PRIOR))
    level, normal = F.log2(perplexity), NormalDist().inv_cdf(passing)
    known = known.select("lang", level.alias("level"))
    quantile = lambda name: F.percentile_approx(name, F.lit(passing), F.lit(10_000))
    by_lang = known.groupBy(F.col("lang").alias("of")).agg(F.avg("level").alias("mean"), F.count("level").alias("n"), quantile("level").alias("top")).checkpoint()
    # Distances from means of few texts are too small by this factor.
    off = (F.col("level") - F.col("mean")) * F.sqrt(F.col("n") / (F.col("n") - 1))
    offs = known.join(by_lang, F.col("lang").eqNullSafe(F.col("of"))).where("n > 1").select(off.alias("off"))
    # The quantile of few texts is their maximum; a normal distribution then tells more.
    n = F.count("off")
    spread = offs.agg((n * quantile("off") + SETTLED * normal * F.sqrt(F.avg(F.col("off") ** 2))) / (n + SETTLED)).first()[0]
    overall = known.agg(F.when(F.count("level") > 1, F.greatest(quantile("level"), F.avg("level") + normal * F.stddev("level")))).first()[0]
    usual_top = F.col("mean") + F.lit(spread).cast("double") * F.sqrt(1 + 1 / F.col("n"))  # the mean itself is uncertain
    own = (F.col("n") * F.col("top") + SETTLED * usual_top) / (F.col("n") + SETTLED)
    return (
        scored.withColumn("perplexity", perplexity)
        .join(by_lang, F.col("lang").eqNullSafe(F.col("of")), "left")
        .withColumn("threshold", F.pow(F.lit(2.0), F.coalesce(own, F.lit(overall).cast("double"))))
        .select("doc_id", "lang", "perplexity", "threshold", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)).alias("accepted"))
    )
