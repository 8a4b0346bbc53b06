"""Phrases, differences between sources and min-max hashed copies against brute force."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from vulnscope.llm import phrase_mining
from vulnscope.llm.minhash_copies import band_keys, min_max_signature, minhash_copies
from vulnscope.llm.phrase_mining import HeavyHitters, collocations
from vulnscope.llm.source_divergence import SharedTrees, source_divergences

A_TO_Z = {c: c + 32 for c in range(65, 91)}
COLUMNS = "doc_id bigint, text string, lang string, source string, part int, count int, term string, key bigint"


def corpus(spark, texts):
    """Documents of two languages and none, with further columns whose names the operators use themselves."""
    rng = random.Random(4)
    rows = [(i, t, rng.choice(["en", "fr", None]), rng.choice(["a", "b", "c", None]), 1, 2, "x", 3) for i, t in enumerate(texts)]
    rows += [(900, None, "en", "silent", 1, 2, "x", 3), (901, "lonely words here", "xx", "one", 1, 2, "x", 3), rows[0]]
    return rows, spark.createDataFrame(rows, COLUMNS)


@pytest.mark.parametrize("step_bytes", [phrase_mining.STEP_BYTES, 500])
def test_collocations(spark, monkeypatch, step_bytes):
    monkeypatch.setattr(phrase_mining, "STEP_BYTES", step_bytes)
    rng = random.Random(8)
    words = ["New", "york", "city", "of", "the", "été", "x\x1fy", "a", "b", "c"]
    texts = ["".join(rng.choice(words) + rng.choice([" "] * 9 + ["\t", ", ", ".", "\n", "  "]) for _ in range(rng.randrange(300))) + " New York city hall" for _ in range(80)]
    rows, docs = corpus(spark, [*texts, "", " \n ", "!?"])
    counts, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(A_TO_Z)):
            found = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(found)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    want = {}
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= 20 and len(p) > 1}
        scored = []
        for p, a in frequent.items():
            if any(b >= a and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in frequent.items()):
                continue
            score, k = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:30], 1):
            want[lang, rank] = (phrase.decode(), -a, left, right, n[lang], -score)
    got = {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in collocations(docs, threshold=20, best=30).collect()}
    assert got == want and len(want) > 60
    if step_bytes > 500:
        assert collocations(docs.limit(0)).count() == 0


def test_every_frequent_key_survives_in_a_merged_summary():
    rng = np.random.default_rng(3)
    keys = np.minimum(rng.zipf(1.3, 200_000), 2**40).astype(np.uint64)
    summary = HeavyHitters(len(keys) // 100 + 1)
    for part in np.array_split(keys, 50):
        summary.merge(*np.unique(part, return_counts=True))
    found, counts = np.unique(keys, return_counts=True)
    kept = dict(zip(summary.keys.tolist(), summary.counts.tolist()))
    assert len(kept) <= summary.capacity and 0 <= summary.missing < 100
    assert all(n - summary.missing <= kept.get(k, 0) <= n for k, n in zip(found.tolist(), counts.tolist()))


def test_source_divergences(spark, texts):
    rows, docs = corpus(spark, texts)
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(A_TO_Z))
        counts[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    want = {}
    for (lang, source), own in counts.items():
        kept = [t for t, n in holders[lang].items() if n >= 3]

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        p, whole = shares(own), shares(sum((c for (other, _), c in counts.items() if other == lang), Counter()))
        pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), s) for (other, s), c in counts.items() if other == lang and s != source for q in [shares(c)]]
        terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t) for t in kept if own[t] and p[t] > whole[t]]
        for part, found in (("pair", pairs), ("term", terms)):
            found.sort(key=lambda x: (x[0], x[1].encode()))
            for rank, (value, item) in enumerate(found[: 200 if part == "term" else None], 1):
                want[lang, source, part, rank] = (item, -value)
    got = {(r.lang, r.source, r.part, r["rank"]): (r["item"], r.value) for r in source_divergences(docs).collect()}
    assert got == want and {k[2] for k in want} == {"pair", "term"}
    assert source_divergences(docs.limit(0)).count() == 0


def test_equal_subtrees_are_shared():
    counts = np.zeros((3, 1024), np.int64)
    counts[1, 5], counts[2] = 7, counts[1]
    trees = SharedTrees(counts)
    assert sum(len(first) for first, _, _ in trees.levels) == 2 * 10 and trees.roots[1] == trees.roots[2]
    left, right, times = trees.leaf_pairs(0, 1)
    assert sorted(zip(trees.leaves[left].tolist(), trees.leaves[right].tolist(), times.tolist())) == [(0, 0, 1023), (0, 7, 1)]


def test_minhash_copies(spark, texts):
    # Chains of copies made up for this test, each with some more words changed at its end.
    rng, texts = random.Random(9), list(texts)
    for _ in range(12):
        copy = [str(rng.randrange(5000)) for _ in range(rng.randrange(8, 120))]
        for at in range(5):
            texts.append(" ".join(copy))
            copy[len(copy) - at * rng.randrange(5) :] = ["new"] * rng.randrange(5)
    docs = spark.createDataFrame([(i, t, 1, 2, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, band int, first int, component string")
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    least = list(range(len(sets)))
    for _ in sets:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and 100 * len(one & other) >= 85 * len(one | other):
                    least[a] = min(least[a], least[b])
    got = {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in minhash_copies(docs).collect()}
    assert got == {i: (len(s), least[i], least[i] == i) for i, s in enumerate(sets)}
    assert len(set(least)) < len(sets) - 20 and minhash_copies(docs.limit(0)).count() == 0
    repeated = minhash_copies(docs.where("doc_id < 3").union(docs.where("doc_id = 1"))).collect()
    assert sorted(row.doc_id for row in repeated) == [0, 1, 1, 2]


def test_signature_estimates_similarity():
    rng = np.random.default_rng(6)
    for size in (7, 40, 3000):
        same = []
        for _ in range(60):
            one = rng.integers(0, 2**64, size, np.uint64)
            other = np.append(one[size // 7 :], rng.integers(0, 2**64, size // 7, np.uint64))
            same.append((min_max_signature(one) == min_max_signature(other)).mean())
            assert np.intersect1d(band_keys(min_max_signature(one)), band_keys(min_max_signature(one[:: -1]))).size == 26
        assert np.mean(same) == pytest.approx((size - size // 7) / (size + size // 7), abs=0.03)
