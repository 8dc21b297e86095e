"""Pairs of equal sales against a greedy search, and nearest stores against all distances."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import asin, cos, radians, sin, sqrt

from tillwright.plans.feed_matching import match_feeds
from tillwright.plans.neighbours import nearest

SALE = "sale_ts timestamp, store_id long, product_id string, quantity long, revenue decimal(18,2), was_repaired boolean"


def test_one_to_one_pairs(spark):
    rng = random.Random(3)
    start = datetime(2025, 3, 1)

    def sales(n, timed):  # made up, with few different values so that many are equal
        return [(start + timedelta(days=rng.randrange(4), minutes=rng.randrange(1440) if timed else 0), rng.randrange(2), "A",
                 1, Decimal("2.00"), rng.random() < 0.1) for _ in range(n)]

    batch, stream = sales(60, False), sales(80, True)
    expected = Counter()
    waiting = sorted(s for s in stream if not s[5])
    left = sorted(b for b in batch if not b[5])
    for later in (0, 1):
        for s in list(waiting):
            partner = next((b for b in left if b[1:5] == s[1:5] and b[0].date() == s[0].date() + timedelta(days=later)), None)
            if partner:
                expected[(*s[1:5], partner[0].date(), s[0])] += 1
                left.remove(partner)
                waiting.remove(s)
    expected += Counter((*b[1:5], b[0].date(), None) for b in left + [b for b in batch if b[5]])
    expected += Counter((*s[1:5], None, s[0]) for s in waiting + [s for s in stream if s[5]])
    found = match_feeds(spark.createDataFrame(batch, SALE), spark.createDataFrame(stream, SALE))
    assert Counter(tuple(r) for r in found.collect()) == expected


def _km(a, b):
    half = sin(radians(a[1] - b[1]) / 2) ** 2 + cos(radians(a[1])) * cos(radians(b[1])) * sin(radians(a[2] - b[2]) / 2) ** 2
    return 2 * 6371 * asin(sqrt(min(1, half)))


def test_nearest_stores(spark):
    rng = random.Random(8)
    places = [(40 + rng.random() / 50, -3 + rng.random() / 50) for _ in range(40)] + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    # Over the pole, over the 180th meridian, a site registered twice, and two equally near.
    places += [(89.9, 0.0), (89.9, 180.0), (10.0, 179.99), (10.0, -179.99), (-40.0, 100.0), (-40.0, 100.0), (-40.000001, 100.0), (-39.9, 100.0), (-40.1, 100.0)]
    stores = [(1000 - k, lat, lon) for k, (lat, lon) in enumerate(places)]
    schema = "store_id long, latitude double, longitude double"
    found = {r.store_id: (r.nearest_store_id, r.distance_km) for r in nearest(spark.createDataFrame(stores, schema)).collect()}
    assert len(found) == len(stores)
    for a in stores:
        others = [(_km(a, b), b[0]) for b in stores if _km(a, b) >= 0.001]
        least = min(others)[0]
        store, km = min((b, km) for km, b in others if km <= least + 0.001)
        assert found[a[0]][0] == store and abs(found[a[0]][1] - km) < 1e-6
    alone = nearest(spark.createDataFrame([(1, 5.0, 5.0), (2, 5.0, 5.0)], schema)).collect()
    assert [(r.nearest_store_id, r.distance_km) for r in alone] == [(None, None)] * 2
    assert nearest(spark.createDataFrame([], schema)).count() == 0
