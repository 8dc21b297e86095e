"""Pairs from rare shingles include every similar pair."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tillwright.llm.rare_shingles import rare_pairs


@pytest.mark.parametrize("threshold", ["0.5", "0.8", "0.9"])
def test_no_similar_pair_is_lost(spark, threshold):
    rng, limit = random.Random(9), Fraction(threshold)
    sets = [set(range(a, a + size)) for a in (0, 500) for size in (1, 2, 3, 9, 10, 40)]
    for base in (range(40), range(20, 70), range(200, 210)):
        sets += [set(rng.sample(base, rng.randint(len(base) // 2, len(base)))) | {rng.randrange(10**6) for _ in range(rng.randint(0, 3))} for _ in range(60)]
    rows = [(k, k // 2, sorted(s)) for k, s in enumerate(sets)]
    found = {tuple(r) for r in rare_pairs(spark.createDataFrame(rows, "node long, component long, shingles array<long>"), limit).collect()}
    similar = {(a, b) for a, b in combinations(range(len(sets)), 2) if a // 2 != b // 2 and len(sets[a] & sets[b]) >= limit * len(sets[a] | sets[b])}
    assert similar and similar <= found
