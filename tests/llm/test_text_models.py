"""The language model behind text quality, and language identification."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortmart.llm import language, quality

#: Made-up word lists that stand for four languages.
LISTS = {
    "de": "der die und das nicht ist ein werden sich auch über schön straße haus",
    "en": "the and that with from this would there which about their house nothing think",
    "es": "que los una para como está pero más todos también niño casa entonces mañana",
    "fr": "les des une dans pour qui être avec très où forêt maison toujours déjà",
}


def _text(lang, seed, n=60):
    return " ".join(random.Random(f"{lang}{seed}").choices(LISTS[lang].split(), k=n))


def _discounts(counts):
    n1, n2, n3, n4 = (max(sum(c == i for c in counts.values()), 1) for i in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    return [min(max(d, 0.1), i) for i, d in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3))]


def _symbols(text):
    """Start symbols, then the classes of a text's bytes, each word with one space after it."""
    spelled = "".join(word + " " for word in text.split())
    return [0] * (quality.ORDER - 1) + [int(quality.SYMBOLS[b]) for b in spelled.encode("utf-8")]


def _kneser_ney(texts):
    """{gram: p} for every n-gram of letters seen, by the textbook formula with dictionaries."""
    grams = Counter()
    for symbols in map(_symbols, texts):
        grams.update(tuple(symbols[k : k + quality.ORDER]) for k in range(len(symbols) - quality.ORDER + 1))
    levels = {quality.ORDER: grams}
    for n in range(quality.ORDER - 1, 0, -1):
        levels[n] = Counter(gram[1:] for gram in levels[n + 1])
    below = defaultdict(lambda: 1 / quality.CLASSES)
    for n in range(1, quality.ORDER + 1):
        counts = levels[n]
        off, total, left = _discounts(counts), Counter(), Counter()
        for gram, c in counts.items():
            total[gram[:-1]] += c
            left[gram[:-1]] += off[min(c, 3) - 1]
        below = {gram: (c - off[min(c, 3) - 1]) / total[gram[:-1]] + left[gram[:-1]] / total[gram[:-1]] * below[gram[1:]] for gram, c in counts.items()}
    return below


def _word_surprise(trusted, letters):
    """A function that gives the bits of a text by words and by letters, with the probability of every word in turn."""
    line = lambda text: ["", *text.split(), ""] if text.split() else []
    pairs = Counter(pair for text in trusted for pair in zip(line(text), line(text)[1:]))
    before, total = Counter(word for _, word in pairs), Counter()
    for (first, _), n in pairs.items():
        total[first] += n
    off, last = _discounts(before), _discounts(pairs)[2]
    unseen = sum(off[min(n, 3) - 1] for n in before.values()) / len(pairs)
    kept = Counter()
    for (first, _), n in pairs.items():
        kept[first] += (n - last) * (n >= quality.KEPT)

    def bits(text):
        symbols, at, by_words, by_letters = _symbols(text), 0, 0.0, 0.0
        for first, word in zip(line(text), line(text)[1:]):
            spelled = 0.0
            for _ in range(len((word + " ").encode("utf-8")) if word else 0):
                code = sum(s * quality.CLASSES**k for k, s in enumerate(reversed(symbols[at : at + quality.ORDER])))
                spelled, at = spelled + float(letters[code]), at + 1
            share = (before[word] - off[min(before[word], 3) - 1]) / len(pairs) if before[word] else unseen * 2**-spelled
            left = 1 - kept[first] / total[first] if total[first] else 1
            n = pairs[first, word]
            by_words -= np.log2((n - last) / total[first] * (n >= quality.KEPT) + left * share if total[first] else share)
            by_letters += spelled
        return (by_words + by_letters) / 2

    return bits


def test_letter_model_equals_the_formula_and_sums_to_one(table):
    texts = [_text(lang, k, 30) for lang in LISTS for k in range(3)] + ["", "A 1-2, x.\n"]
    surprise = quality.letter_model(quality.count_grams(table(enumerate(texts)))).astype(float)
    p = 2.0**-surprise
    assert np.allclose(p.reshape(-1, quality.CLASSES).sum(axis=1), 1, atol=1e-3)
    for gram, wanted in _kneser_ney(texts).items():
        code = int(sum(s * quality.CLASSES**k for k, s in enumerate(reversed(gram))))
        assert abs(p[code] - wanted) < 1e-5


@pytest.mark.parametrize("frequent", [quality.FREQUENT, 40, 0])
def test_surprise_of_texts_equals_the_formula_however_many_words_the_tasks_hold(table, odd, monkeypatch, frequent):
    monkeypatch.setattr(quality, "FREQUENT", frequent)
    trusted = [_text(lang, k, 80) for lang in LISTS for k in range(4)]
    texts = dict(enumerate([*trusted[::3], _text("en", 99), "the the the the", "unseen words\n\n  that And this"])) | {100 + k: t for k, t in odd.items() if k < 9}
    bits = _word_surprise(trusted, quality.letter_model(quality.count_grams(table(enumerate(trusted)))))
    rows = quality.surprises(table(texts), table(enumerate(trusted))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.n_symbols == sum(len(w.encode("utf-8")) + 1 for w in text.split())
        assert abs(row.bits - bits(text)) < 1e-3 * max(1, row.n_symbols)


def test_rare_words_are_joined_however_small_the_model(spark):
    model = spark.createDataFrame([(-n, n, -float(n)) for n in range(1, 9)], "gram long, n long, weight double")
    grams, weights, rare = quality.frequent_and_rare(model)
    assert grams.tolist() == weights.tolist() == [-8, -7, -6, -5, -4]
    assert {r.gram for r in rare.collect()} == {-1, -2, -3}


def test_counts_are_the_same_in_blocks_of_any_size(table, monkeypatch):
    texts = table({k: _text(lang, k) for k, lang in enumerate([*LISTS] * 5)}).coalesce(1)
    whole = {tuple(r) for r in quality.count_grams(texts).collect()}
    monkeypatch.setattr(quality, "BLOCK", 500)
    monkeypatch.setattr(quality, "GATHERED", 50)
    assert {tuple(r) for r in quality.count_grams(texts).collect()} == whole


def test_odd_looking_texts_are_rejected_and_usual_ones_kept(spark, table):
    good = {k: _text("en", k) for k in range(300)}
    junk = {1000 + k: good[k].upper() for k in range(5)} | {2000 + k: " ".join(["zqx"] * 60) for k in range(5)} | {3000: good[1].replace(" ", "### ")}
    odd = {4000: None, 4001: "", 4002: good[3]}
    trusted = spark.createDataFrame([(k,) for k in range(150)] + [(None,), (3,), (99999,)], "doc_id long")
    rows = quality.classify_quality(table(good | junk | odd), trusted).collect()
    assert len(rows) == len(good | junk | odd)
    rejected = {r.doc_id for r in rows if not r.accepted}
    assert set(junk) <= rejected and not rejected & set(odd)
    assert len(rejected & set(good)) <= 6


def test_few_trusted_texts_of_a_language_reject_no_usual_ones(spark, table):
    many = table({k: _text("en", k) for k in range(200)}, lang="en")
    few = table({1000 + k: _text("en", 1000 + k) for k in range(100)}, lang="rare")
    trusted = spark.createDataFrame([(k,) for k in [*range(150), 1000, 1001]], "doc_id long")
    rows = quality.classify_quality(many.union(few), trusted).where("lang = 'rare'").collect()
    assert len(rows) == 100 and sum(not r.accepted for r in rows) <= 5


def test_without_trusted_texts_everything_is_accepted(spark, table, odd):
    none = spark.createDataFrame([], "doc_id long")
    assert all(r.accepted for r in quality.classify_quality(table(odd), none).collect())
    assert quality.classify_quality(table({}), none).count() == 0


def test_languages_of_held_out_texts(table, odd):
    texts = {1000 * i + k: (_text(lang, k), lang) for i, lang in enumerate(LISTS) for k in range(60)}
    labelled = table({i: t for i, (t, _) in texts.items()}).drop("lang")
    names = F.element_at(F.array(*map(F.lit, LISTS)), (F.col("doc_id") / 1000).cast("int") + 1)
    labelled = labelled.withColumn("lang", F.when(F.col("doc_id") % 50 != 7, names))
    model = language.fit_languages(labelled.where("doc_id % 5 > 0"))
    found = {r.doc_id: r for r in language.identify_languages(labelled.where("doc_id % 5 = 0"), model).collect()}
    assert len(found) == 48 and all(r.lang_pred == texts[i][1] and 0 < r.score <= 1 for i, r in found.items())
    assert sum(r.rejected for r in found.values()) <= 10
    rows = {r.doc_id: r for r in language.identify_languages(table(odd | {50: "123 !!!", 51: "zqzqxj", 52: "\u00bd \u00b2 \u2167"}), model).collect()}
    assert all(rows[i].lang_pred == "und" and rows[i].score == 0 for i in (1, 2, 3, 50, 52))
    assert rows[51].rejected and rows[51].lang_pred != "und"


def test_nothing_learnt_and_nothing_to_identify(table, odd):
    model = language.fit_languages(table(odd))
    assert {r.lang_pred for r in language.identify_languages(table(odd), model).collect()} == {"und"}
    assert language.identify_languages(table({}), model).count() == 0
