"""Near duplicates by min-max hashing against all pairs. All texts are made up."""

import random
import re
from itertools import combinations

import numpy as np

from tillwright.llm.minmax import FUNCTIONS, near_duplicates, signatures


def _set(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()


def _expected(rows, words=4):
    sets = {i: _set(t, words) for i, t, *_ in rows}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
            one, other = sorted((group[a], group[b]))
            group = {i: one if g == other else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def _edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "one", "One", "two words", "TWO\twords", "Ärger ärger", "ärger ärger"]
    for length in (5, 8, 30, 120, 900):
        for _ in range(3):
            words = [f"w{rng.randrange(5000)}" for _ in range(length)]
            # Families in which some copies link only through others.
            texts += [" ".join(words)] * 2 + [_edited(rng, words, changes) for changes in range(length // 12 + 2) for _ in range(3)]
    texts.append(" ".join(f"long{k % 7001}" for k in range(60000)))
    rng.shuffle(texts)
    rows = [(7 * k - 50, t, k) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int").repartition(6)
    found = {r.doc_id: tuple(r)[1:] for r in near_duplicates(docs).collect()}
    assert found == _expected(rows)


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(4)
    shared, one, other = (rng.integers(0, 2**63, n).astype(np.uint64) for n in (800, 100, 100))
    a, b = signatures([np.concatenate([shared, one]), np.concatenate([shared, other])])
    assert a.shape == (2 * FUNCTIONS,) and abs(np.mean(a == b) - 0.8) < 0.12
