"""The operators' results computed row by row in plain Python, for small tables."""

import hashlib
import re
import zlib
from collections import defaultdict

import xxhash

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def words(text):
    return WORD.findall((text or "").translate(UPPER))


def duplicates(texts):
    """{doc_id: (keep_id, group_size, kept, digest)}"""
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text or ""].append(i)
    return {i: (max(ids), len(ids), i == max(ids), sha(text)) for text, ids in groups.items() for i in ids}


def simhash(text, shingle=3):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    if not found:
        return 0
    parts = [" ".join(found[k : k + shingle]) for k in range(max(len(found) - shingle + 1, 1))]
    hashes = [xxhash.xxh64_intdigest(x.encode("utf-8"), seed=42) for x in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, radius=2):
    """{doc_id: smallest doc_id reachable} by comparing all pairs."""
    root = {i: i for i in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(prints)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if (prints[a] ^ prints[b]).bit_count() <= radius:
                p, q = find(a), find(b)
                root[max(p, q)] = min(p, q)
    return {i: find(i) for i in ids}


def contamination(texts, items, window=10):
    """{doc_id: (n_words, n_hit, sorted item ids)}"""
    parts = defaultdict(set)
    for item, text in items.items():
        found = words(text)
        for k in range(max(len(found) - window, 0) + 1 if found else 0):
            parts[tuple(found[k : k + window])].add(str(item))
    lengths = {len(x) for x in parts}
    out = {}
    for i, text in texts.items():
        found, hit, ids = words(text), set(), set()
        for n in lengths:
            for k in range(len(found) - n + 1):
                if (part := tuple(found[k : k + n])) in parts:
                    hit |= set(range(k, k + n))
                    ids |= parts[part]
        out[i] = (len(found), len(hit), sorted(ids))
    return out


def phrases(text, wanted):
    """[(first word, label)] of phrases in a text."""
    found = words(text)
    return sorted((k, label) for phrase, label in wanted.items() for k in range(len(found)) if found[k : k + len(p := phrase.split())] == p)


def crc(text):
    return zlib.crc32((text or "").encode("utf-8"))
