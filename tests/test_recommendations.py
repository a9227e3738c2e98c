"""Recommendations against sums over all pairs, with one product that most baskets hold."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from shoplens.plans import recommendations
from shoplens.session import materialize


@pytest.mark.parametrize("few", [3, 32])
def test_bound_on_similarities_loses_no_recommendation(spark, monkeypatch, few):
    monkeypatch.setattr(recommendations, "FEW_PRODUCTS", few)
    rng = random.Random(6)
    baskets = [(i, rng.randint(1, 60), {0} | set(rng.choices(range(1, 120), k=rng.randint(0, 5)))) for i in range(300)]
    baskets += [(1000, 99, {500}), (1001, 98, set(range(40)))]
    n = Counter(p for *_, items in baskets for p in items)
    both = Counter((p, q) for *_, items in baskets for p in items for q in items if p != q)
    bought = defaultdict(set)
    for _, user, items in baskets:
        bought[user] |= items
    expected = []
    for user, items in bought.items():
        scores = {q: round(sum(both[p, q] / math.sqrt(n[p] * n[q]) for p in items), 9) for q in set(n) - items}
        best = sorted((-s, q) for q, s in scores.items() if s > 0)[:10]
        expected += [(user, rank, q, -s) for rank, (s, q) in enumerate(best, 1)]
    items = spark.createDataFrame([(r, p) for r, _, items in baskets for p in items], "receipt_id long, product_id long")
    owned = spark.createDataFrame([(u, p) for u, items in bought.items() for p in items], "user_id long, product_id long")
    found = recommendations.recommend(owned, recommendations.product_similarity(items)).collect()
    assert sorted(map(tuple, found)) == [(*r[:3], pytest.approx(r[3], abs=1e-9)) for r in sorted(expected)]


def test_a_popular_product_brings_few_candidates(spark, monkeypatch):
    rng, rows = random.Random(7), []

    def counted(df):
        kept = materialize(df)
        rows.append(kept.count())
        return kept

    baskets = {i: {0, *rng.sample(range(1, 400), 3)} for i in range(500)}
    items = spark.createDataFrame([(i, p) for i, own in baskets.items() for p in own], "receipt_id long, product_id long")
    similar = recommendations.product_similarity(items)
    monkeypatch.setattr(recommendations, "materialize", counted)
    assert recommendations.recommend(items.withColumnRenamed("receipt_id", "user_id"), similar).count() == 5000
    assert max(rows) < 30 * len(baskets)
