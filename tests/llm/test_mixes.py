"""Source divergence, mixing and fill-in-the-middle against plain Python."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import plain
import pyarrow.parquet as pq
import pytest

from cohortmart.llm import divergence, infill, jobs, mixing

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SPACE = r"\x20\x09-\x0D"
TOKEN = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")


def _divergence(rows, least=10, best=10):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = TERM.findall((text or "").translate(plain.UPPER))
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = set()
    for lang, held in docs.items():
        kept = [t for t, n in held.items() if n >= least]
        groups = {s: c for (l, s), c in counts.items() if l == lang}

        def share(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        gap = lambda p, q: (p - q) ** 2 // (p + q)
        p, q = {s: share(c) for s, c in groups.items()}, share(sum(groups.values(), Counter()))
        for a in groups:
            pairs = [(-sum(gap(p[a][t], p[b][t]) for t in kept), b) for b in groups if b != a]
            terms = [(-gap(p[a][t], q[t]), t) for t in kept if groups[a][t] and p[a][t] > q[t]]
            by_bytes = lambda x: (x[0], x[1].encode("utf-8"))
            out |= {(lang, a, "pair", item, -v, k + 1) for k, (v, item) in enumerate(sorted(pairs, key=by_bytes))}
            out |= {(lang, a, "term", item, -v, k + 1) for k, (v, item) in enumerate(sorted(terms, key=by_bytes)[:best])}
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_divergence_of_stored_documents(spark, data_dir, name):
    rows = pq.read_table(f"{data_dir}/{name}/documents.parquet", columns=["lang", "source", "text"]).to_pylist()
    want = _divergence([tuple(r.values()) for r in rows])
    got = [tuple(r) for r in jobs.compare_sources(spark, f"{data_dir}/{name}").collect()]
    assert len(got) == len(want) and set(got) == want


def test_divergence_in_many_shards_and_without_terms(table, odd, monkeypatch):
    assert divergence.source_divergence(table({})).count() == 0
    monkeypatch.setattr(divergence, "SHARD", 7)
    rng = random.Random(4)
    rows = [(k, " ".join(rng.choices("Ä b ab ba straße Tür x y zz".split(), k=rng.randrange(30)))) for k in range(200)] + list(odd.items())
    documents = table(rows, lang="de").withColumn("source", divergence.F.when(divergence.F.col("doc_id") % 4 > 0, (divergence.F.col("doc_id") % 4).cast("string")))
    documents = documents.union(table({900: "too few"}, lang="en")).union(table({901: None}))
    want = _divergence([(r.lang, r.source, r.text) for r in documents.collect()], least=12, best=3)
    assert {tuple(r) for r in divergence.source_divergence(documents, least_docs=12, best=3).collect()} == want


def test_terms_of_texts_cut_into_blocks(table, monkeypatch):
    texts = {k: f"Öl WORT{chr(97 + k % 26)} é" * 3 for k in range(400)}
    whole = {tuple(r) for r in divergence.term_counts(table(texts)).collect()}
    cut = divergence.blocks
    monkeypatch.setattr(divergence, "blocks", lambda batches: cut(batches, limit=500))
    assert {tuple(r) for r in divergence.term_counts(table(texts)).collect()} == whole
    assert {term for _, _, term, _, _ in whole} >= {"", "Öl", "worta", "é"}


def test_shares_of_huge_counts():
    counts, total = [0, 10**15 // 3, 10**15 - 7], 10**15
    want = [1 + 10**9 * (c + 2) // (total + 6) for c in counts]
    assert divergence.shares(np.array(counts), np.int64(total), 3).tolist() == want


def _targets(sizes, weights=(1, 2, 3), most=3):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    total, full = Fraction(sum(sizes.values())), {}
    while True:
        rest = [s for s in order if s not in full]
        left = total - sum(full.values())
        share = {s: left * weight[s] / sum(weight[x] for x in rest) for s in rest}
        above = {s: Fraction(most * sizes[s]) for s in rest if share[s] > most * sizes[s]}
        if not above:
            return full | share
        full |= above


def _check_mix(rows, texts_of, tolerance):
    """``texts_of``: {doc_id: (source, text)}"""
    size = {i: len(re.findall(f"[^{SPACE}]+", text or "")) for i, (_, text) in texts_of.items()}
    total = Counter()
    for i, (source, _) in texts_of.items():
        total[source] += size[i]
    want, taken = _targets(total), Counter()
    assert len(rows) == len(texts_of)
    for r in rows:
        source = texts_of[r.doc_id][0]
        assert (r.size, r.source_size) == (size[r.doc_id], total[source]) and abs(r.target - want[source]) < 1e-6 * (1 + want[source])
        assert r.taken % max(r.size, 1) == 0 and 0 <= r.taken <= 3 * r.size
        taken[source] += r.taken
    for source in total:
        largest = max(size[i] for i in texts_of if texts_of[i][0] == source)
        assert abs(taken[source] - want[source]) <= max(tolerance * want[source], largest)


@pytest.mark.parametrize("name", ["sf0.001", "odd", "sf0.01"])
def test_mix_of_stored_documents(spark, data_dir, name):
    stored = pq.read_table(f"{data_dir}/{name}/documents.parquet", columns=["doc_id", "source", "text"]).to_pylist()
    rows = jobs.mix_documents(spark, f"{data_dir}/{name}").collect()
    _check_mix(rows, {r["doc_id"]: (r["source"], r["text"]) for r in stored}, 0.01)
    assert sorted(rows) == sorted(jobs.mix_documents(spark, f"{data_dir}/{name}").repartition(5).collect())


def test_mix_in_many_small_buckets(spark, table):
    rng = random.Random(9)
    texts = {k: " ".join(["w"] * rng.randrange(60)) for k in range(3000)}
    documents = table(texts).withColumn("source", divergence.F.when(divergence.F.col("doc_id") >= 2000, "a").when(divergence.F.col("doc_id") >= 40, "b"))
    mix = mixing.mix_sources(documents, bucket=20)
    rows = mix.withColumn("taken", mix["copies"] * mix["size"]).collect()
    _check_mix(rows, {k: ("a" if k >= 2000 else "b" if k >= 40 else None, t) for k, t in texts.items()}, 0.01)
    assert mixing.mix_sources(table({})).count() == 0
    empty = mixing.mix_sources(table([(1, None), (1, None), (None, "")])).collect()
    assert [(r.size, r.target, r.copies) for r in empty] == [(0, 0.0, 0)] * 3


def test_flight_keeps_both_totals_and_the_chances():
    rng, mean = random.Random(1), np.zeros(12)
    sizes, chances = [rng.randrange(50) for _ in range(12)], [0.3] * 6 + [0.6] * 6
    for _ in range(4000):
        found = np.array(mixing.fly(sizes, chances, [rng.random() for _ in range(12)]))
        assert sum((found > 0) & (found < 1)) <= 2
        assert abs(found.sum() - sum(chances)) < 1e-6 and abs(found @ sizes - np.dot(chances, sizes)) < 1e-5
        mean += found / 4000
    assert np.abs(mean - chances).max() < 0.05


def _infill(doc_id, text):
    text, found = text or "", TOKEN.findall(text or "")
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(found), "plain", None, None, text
    a, b = sorted((h1 % (len(found) + 1), h2 % (len(found) + 1)))
    prefix, middle, suffix = "".join(found[:a]), "".join(found[a:b]), "".join(found[b:])
    spm = h4 % 100 < 80
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(found), "spm" if spm else "psm", len(prefix), len(middle), output


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_infill_of_stored_documents(spark, data_dir, name):
    stored = pq.read_table(f"{data_dir}/{name}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    want = {r["doc_id"]: (*(made := _infill(r["doc_id"], r["text"]))[:4], plain.sha(made[4]), plain.sha(r["text"] or "")) for r in stored}
    assert {r.doc_id: tuple(r)[1:] for r in jobs.make_infill_examples(spark, f"{data_dir}/{name}").collect()} == want


def test_infill_of_odd_texts(table, odd):
    #: Made up: texts that contain or nearly contain the marks.
    near = ["<P", ">S> <", "a <M> b", "<", "S>", " \n", " x ", "<<S", "P> M>"]
    rows = [(k, t) for k, t in odd.items()] + [(100 + k, near[k % len(near)]) for k in range(200)] + [(None, "a b c"), (7, "a b"), (7, "a b")]
    made = infill.fill_in_middle(table(rows))
    got = made.withColumn("text", infill.restored(made["output"], made["form"])).collect()
    key = lambda x: str(x)
    assert sorted(((r.doc_id, r.text, *tuple(r)[1:6]) for r in got), key=key) == sorted(((i, t or "", *_infill(i, t)) for i, t in rows), key=key)
    assert infill.fill_in_middle(table({})).count() == 0


def test_rank_index_finds_every_value():
    rng = np.random.default_rng(2)
    for steps in ([1] * 5000, rng.integers(1, 30, 9000), np.where(rng.random(9000) < 0.01, 100_000, 3), [5], []):
        values = np.cumsum(np.array(steps, np.int64))
        index = infill.fit_ranks(values)
        ranks = np.arange(len(values))
        assert (index.at(ranks) == values).all() if len(values) else len(index.starts) == 0
        assert len(values) == 0 or np.abs(index.predict(ranks) - values).max() <= infill.ERROR
