"""Dish pairs over more dishes than one block holds."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from tiffin.plans import affinity


def test_pairs_of_thousands_of_dishes_match_plain_counting(spark, monkeypatch):
    # Invented dish names; a few dishes are ordered by most customers.
    rng = random.Random(8)
    dishes = [f"dish {i}" for i in range(3000)]
    menus = {c: {*rng.sample(dishes, 90), *rng.sample(dishes[:12], 8)} for c in range(70)}
    both = Counter(pair for menu in menus.values() for pair in combinations(sorted(menu), 2))
    each = Counter(dish for menu in menus.values() for dish in menu)
    orders = spark.createDataFrame([(c, d) for c, menu in menus.items() for d in menu for _ in range(1 + c % 2)], "customer_id long, order_item string")

    monkeypatch.setattr(affinity, "DISHES_PER_BLOCK", 700)
    found = affinity.dish_pair_affinity(orders, min_customers=2).collect()
    assert {(r.item_a, r.item_b): (r.customers_a, r.customers_b, r.customers_both) for r in found} == {
        (a, b): (each[a], each[b], n) for (a, b), n in both.items() if n >= 2
    }
