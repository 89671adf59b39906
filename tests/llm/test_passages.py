"""Benchmark passages and licence passages against brute force."""

import random

import plain
import pytest

from cohortmart.llm import decontaminate, licences

WORDS = [f"w{k}" for k in range(40)]


def _planted():
    """Made-up items, and texts that hold whole, cut and nearly equal passages of them."""
    rng = random.Random(11)
    items = {k: " ".join(rng.choices(WORDS, k=rng.choice([3, 9, 10, 11, 30]))) for k in range(12)}
    items |= {20: None, 21: "", 22: "!!", 23: "w1 W2-w3", 24: items[0]}
    texts = {}
    for k in range(60):
        found = rng.choices(WORDS, k=50)
        passage = (items[k % 12] or "").split()
        cut = rng.randrange(len(passage)) if k % 3 else 0
        found[20:20] = passage[cut:]
        texts[k] = ", ".join(found).upper() if k % 2 else " ".join(found)
    return items, texts | {100: None, 101: "", 102: items[3], 103: "w1 w2 w3 w1 w2 w3"}


@pytest.mark.parametrize("bits", [1 << 26, 1 << 7])
def test_benchmark_passages_equal_brute_force(spark, table, bits):
    """Also with a filter so small that it lets nearly everything through."""
    items, texts = _planted()
    stored = spark.createDataFrame([*items.items()], "item_id long, text string")
    rows = decontaminate.contaminated_passages(table(texts), stored, filter_bits=bits).collect()
    got = {r.doc_id: (r.n_words, sum(s.end - s.start for s in r.spans), r.item_ids) for r in rows}
    assert got == plain.contamination(texts, items)


def test_rows_with_null_and_repeated_ids_stay(spark, table):
    item = "one two three four five six seven eight nine ten eleven"  # made up
    rows = [(None, item), (None, "x"), (7, "so " + item), (7, "so " + item), (7, None)]
    found = decontaminate.contaminated_passages(table(rows), spark.createDataFrame([(None, item)], "item_id long, text string")).collect()
    got = sorted((str(r.doc_id), r.n_words, [tuple(s) for s in r.spans], r.item_ids) for r in found)
    assert got == [("7", 0, [], []), ("7", 12, [(1, 12)], [""]), ("7", 12, [(1, 12)], [""]), ("None", 1, [], []), ("None", 11, [(0, 11)], [""])]


def test_no_items_and_no_documents(spark, table, odd):
    none = spark.createDataFrame([], "item_id long, text string")
    assert all(not r.spans for r in decontaminate.contaminated_passages(table(odd), none).collect())
    some = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    assert decontaminate.contaminated_passages(table({}), some).count() == 0


def _passages(text, containment):
    """Every matching passage by trying each place; overlapping ones of a label are joined."""
    found, out = plain.words(text), []
    for label, template, needs, bars in licences.TEMPLATES:
        template = plain.words(template)
        held, n = set(template), len(template)
        for k in range(max(len(found) - n, 0) + 1 if found else 0):
            here = set(found[k : k + n])
            if len(held & here) / len(held) >= containment - 1e-9 and set(needs.split()) <= here and not here & set(bars.split()):
                out.append((label, k, min(k + n, len(found)), len(held & here) / len(held)))
    joined = []
    for label, start, end, share in sorted(out):
        if joined and joined[-1][0] == label and start < joined[-1][2]:
            _, first, last, best = joined.pop()
            start, end, share = first, max(last, end), max(best, share)
        joined.append((label, start, end, share))
    return joined


def test_licence_passages_equal_brute_force(table, odd):
    rng = random.Random(13)
    texts = dict(odd)
    for k in range(80):
        passage = rng.choice([*[x.text for x in licences.TEMPLATES], *licences.PHRASES]).split()
        if k % 3:
            passage[rng.randrange(len(passage))] = rng.choice(["license", "the", "other"])
        found = rng.choices(["the", "license", "cc", "by", "under", "word", "reserved", "0"], k=rng.choice([0, 3, 40]))
        texts[200 + k] = "; ".join(found + passage + rng.choices(["public", "all", "rights", "of"], k=rng.choice([0, 20])))
    rows = licences.scan_licences(table(texts)).collect()
    assert {r.doc_id: r.n_words for r in rows} == {i: len(plain.words(t)) for i, t in texts.items()}
    assert {r.doc_id: [tuple(x) for x in r.places] for r in rows} == {i: plain.phrases(t, licences.PHRASES) for i, t in texts.items()}
    got = {r.doc_id: [tuple(x) for x in r.matches] for r in rows}
    assert got == {i: _passages(t, 0.8) for i, t in texts.items()}


def test_licences_are_told_from_their_neighbours(table):
    notice = next(x.text for x in licences.TEMPLATES if x.label == "mit" and "charge" in x.text)
    wanted = {
        notice: "mit",
        "Released under the BSD license": "bsd",
        "Licensed under CC BY-SA 4.0": "cc-by-sa",
        "Licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa",
        "Licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
        "This work is licensed under the GNU General Public License, version 2": "gpl-2",
        "This work is licensed under the GNU Lesser General Public License, version 3": "lgpl-3",
    }
    rows = licences.scan_licences(table(enumerate(wanted))).collect()
    assert {r.doc_id: [x.label for x in r.matches] for r in rows} == {k: [x] for k, x in enumerate(wanted.values())}


def test_each_copy_of_a_notice_is_found(table):
    line, between = "Released under the MIT License. ", "other words " * 20
    row = licences.scan_licences(table({1: (line + between) * 3})).first()
    assert [x.label for x in row.matches] == ["mit"] * 3 and all(x.containment == 1 for x in row.matches)


def test_licences_of_no_documents(table):
    assert licences.scan_licences(table({})).count() == 0
