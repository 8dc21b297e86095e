"""Distributed order statistics checked against a brute-force computation."""

import random
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tillwright.operators.ranking import descending_rank, exact_quantiles
from tillwright.operators.stats import approx_quartiles


def _discrete(values, num, den):
    s = sorted(values)
    n = len(s)
    for v in s:
        if sum(1 for x in s if x <= v) * den >= num * n:
            return v


def test_exact_quartiles_match_brute_force(spark):
    rng = random.Random(7)
    values = [rng.choice([1, 2, 2, 3, 5, 8, 13, 500]) + rng.randint(0, 40) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v bigint")
    q1, q3 = exact_quantiles(df, "v", [(1, 4), (3, 4)])
    got = spark.range(1).select(q1.alias("a"), q3.alias("b")).first()
    assert (got.a, got.b) == (_discrete(values, 1, 4), _discrete(values, 3, 4))


@settings(max_examples=4, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=60))
def test_descending_rank_matches_sql_rank(spark, values):
    df = spark.createDataFrame([(i, Decimal(v)) for i, v in enumerate(values)], "id bigint, v decimal(18,2)")
    got = {r.id: r.rank for r in descending_rank(df, "v", "rank").collect()}
    want = {i: 1 + sum(1 for x in values if x > v) for i, v in enumerate(values)}
    assert got == want


def test_approx_quartiles_rank_error(spark):
    rng = random.Random(3)
    values = [rng.randint(0, 100_000) for _ in range(20_000)]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    q1, q3 = approx_quartiles(df, "v")
    got = spark.range(1).select(q1.alias("a"), q3.alias("b")).first()
    s = sorted(values)
    for q, frac in ((got.a, 0.25), (got.b, 0.75)):
        lo = s.index(q) + 1
        hi = len(s) - s[::-1].index(q)
        exact_rank = next(i + 1 for i, v in enumerate(s) if (i + 1) >= frac * len(s))
        assert lo - len(s) / 10_000 <= exact_rank <= hi + len(s) / 10_000


def test_many_buckets_on_few_values(spark):
    values = [5, 5, 7, 1, 9, 9, 9, 2]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id bigint, v bigint")
    got = {r.id: r.rank for r in descending_rank(df, "v", "rank").collect()}
    assert got == {i: 1 + sum(1 for x in values if x > v) for i, v in enumerate(values)}
    q1, q3 = exact_quantiles(df, "v", [(1, 4), (3, 4)])
    row = spark.range(1).select(q1.alias("a"), q3.alias("b")).first()
    assert (row.a, row.b) == (_discrete(values, 1, 4), _discrete(values, 3, 4))
