"""Exact duplicates, SimHash groups and the components behind them."""

import random

import plain
from cohortmart.llm import exact_dedup, graph, simhash


def test_exact_duplicates_equal_grouping_by_text(table, odd):
    rng = random.Random(3)  # long texts that differ in one place only
    long = "".join(rng.choice("abcde \n") for _ in range(40_000))
    texts = odd | {30: long, 31: long, 32: long[:20_000] + "#" + long[20_001:], 33: long + " ", 34: long[::-1]}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup.exact_duplicates(table(texts)).collect()}
    assert got == plain.duplicates(texts)


def test_exact_duplicates_of_repeated_rows_and_null_ids(table):
    rows = exact_dedup.exact_duplicates(table([(1, "a"), (1, "a"), (None, "a"), (None, "b")])).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in rows) == [
        ("1", "1", 3, True), ("1", "1", 3, True), ("None", "1", 3, False), ("None", "None", 1, True)
    ]
    assert exact_dedup.exact_duplicates(table({})).count() == 0


def test_simhash_equals_comparing_all_pairs(table, odd):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(300)]
    texts = dict(odd)
    for k in range(20):
        base = rng.choices(words, k=400)
        texts[100 + 3 * k] = " ".join(base)
        texts[101 + 3 * k] = " ".join([*base[:-1], "changed"])
        texts[102 + 3 * k] = " ".join(base[:200] + rng.choices(words, k=200))
    prints = {i: plain.simhash(text) for i, text in texts.items()}
    rows = simhash.near_duplicates(table(texts)).collect()
    assert {r.doc_id: int(r.fingerprint, 16) for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == plain.components(prints)


def test_simhash_of_repeated_rows_null_ids_and_no_rows(table):
    rows = simhash.near_duplicates(table([(2, "a b c"), (2, "a b c"), (None, "a b c"), (None, None)])).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in rows) == [("2", "2"), ("2", "2"), ("None", "2"), ("None", "None")]
    assert simhash.near_duplicates(table({})).count() == 0


def test_links_connect_all_near_fingerprints_when_bands_are_split(spark):
    rng = random.Random(7)
    values = {rng.getrandbits(64) & ~((1 << 45) - 1 << 19) for _ in range(60)}  # two of three bands nearly alike
    values |= {v ^ (1 << rng.randrange(64)) for v in values} | {0, 1, 3, 1 << 63}
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    links = simhash.near_links(spark.createDataFrame([(x,) for x in signed.values()], "fingerprint long"), radius=2, block=9)
    found = {r.node: r.root for r in graph.connected_components(links).collect()}
    roots = plain.components({x: v for v, x in signed.items()})
    assert {x: found.get(x, x) for x in roots} == roots


def test_components_of_long_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 60)] + [(100, 100 + k) for k in range(1, 50)] + [(7, 7), (300, 299), (299, 300)]
    found = {r.node: r.root for r in graph.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 1 for k in range(1, 61)} | {100 + k: 100 for k in range(50)} | {299: 299, 300: 299}
    assert graph.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
