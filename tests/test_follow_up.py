"""Comparables, expected rents and price history against plain versions, on odd made-up rows."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import diff_multisets
from pricefence.operators.effects import fit_group_effects
from pricefence.operators.nearest import nearest_peers
from pricefence.plans import follow_up
from pricefence.sources import schemas
from tables import OFFLINE, ONLINE, listing


def test_nearest_peers_equal_all_pairs(spark):
    draw = random.Random(2)
    value = lambda: draw.choice([None, 0.0, 20.0, 20.0, 20.0, draw.choice([10.5, 30.0, 31.25]), round(draw.uniform(-5, 80), 1)])
    row = lambda codes: (draw.choice([1, 1, 1, 2, None]), value(), f"c{draw.randint(0, codes)}", draw.randint(0, 3))
    peers, queries = {row(30) for _ in range(500)}, {row(60) for _ in range(150)}
    schema = "circle int, size double, code string, price int"
    found = nearest_peers(spark.createDataFrame(sorted(queries, key=repr), schema), spark.createDataFrame(sorted(peers, key=repr), schema),
                          ["circle"], "size", "code", ["code", "price"], 4)
    last = lambda v: (v is None, v or 0)
    expected = []
    for q in queries:
        distance = lambda p: None if q[1] is None or p[1] is None else abs(q[1] - p[1])
        mine = [p for p in peers if p[0] == q[0] and q[0] is not None and p[2] != q[2]]
        expected += [(*q, *p[1:]) for p in sorted(mine, key=lambda p: (last(distance(p)), p[2], p[3], last(p[1])))[:4]]
    assert len(expected) > 300 and diff_multisets([tuple(r) for r in found.collect()], expected) is None


def solve(rows):
    """The same least squares by one dense system."""
    groups = [sorted({r[i] for r in rows if r[i] is not None}) for i in (2, 3)]
    design = np.array([[1.0, r[0], *(r[2] == g for g in groups[0]), *(r[3] == g for g in groups[1])] for r in rows])
    penalty = np.diag([0.0, 0.0, *[1.0] * (design.shape[1] - 2)])
    found = np.linalg.lstsq(design.T @ design + penalty, design.T @ np.array([r[1] for r in rows]), rcond=None)[0]
    return found[0], found[1], dict(zip(groups[0] + groups[1], found[2:]))


@pytest.mark.parametrize("n", [1, 2, 40, 3000])
def test_group_effects_equal_a_dense_solution(spark, n):
    draw = random.Random(n)
    rows = [(draw.uniform(2, 5), draw.uniform(6, 9), draw.choice(["a", "b", "b", "b", "c"]), draw.choice([None, *range(40)])) for _ in range(n)]
    fit = fit_group_effects(spark.createDataFrame(rows, "x double, y double, brand string, circle long"), "x", "y", "brand", "circle")
    effects = {r.code: r.effect for r in [*fit.a_effects.collect(), *fit.b_effects.collect()]}
    if n == 1:
        assert fit.slope == 0 and math.isclose(fit.constant, rows[0][1]) and not any(effects.values())
        return
    constant, slope, expected = solve(rows)
    assert math.isclose(fit.constant, constant, rel_tol=1e-8) and math.isclose(fit.slope, slope, rel_tol=1e-7, abs_tol=1e-9)
    assert effects.keys() == expected.keys() and all(math.isclose(effects[g], expected[g], abs_tol=1e-8) for g in effects)


def test_expected_rents_of_odd_rows(spark, scratch):
    rows = [listing(f"BJ{i}", 1000 + 60 * i, brand="AB"[i % 2], area=i % 3 or None) for i in range(40)]
    rows += [listing("nan", float("nan")), listing("none", None), listing("other", 2000, brand="off", area=77, status=OFFLINE)]
    spark.createDataFrame(rows, schemas.LISTINGS).write.parquet(f"{scratch}/listings.parquet")
    found = {r.house_code: r for r in follow_up.expected_rents(spark, scratch).collect()}
    assert len(found) == 42 and found["nan"].price_ratio is None and found["none"].expected_price > 0
    assert all(math.isclose(r.price_ratio, r.rent_price_listing / r.expected_price) for c, r in found.items() if c not in ("nan", "none"))
    # no price can be learned from
    spark.createDataFrame(rows[40:42], schemas.LISTINGS).write.parquet(f"{scratch}/none/listings.parquet")
    assert [r.expected_price for r in follow_up.expected_rents(spark, f"{scratch}/none").collect()] == [None, None]


def test_price_history_is_the_same_in_any_order(spark, scratch):
    draw = random.Random(9)
    days = [f"2024010{i}" for i in range(1, 6)]
    rows = [listing(code, draw.choice([None, 900, 1000]), pt=f"{day}000000", status=draw.choice([ONLINE, ONLINE, OFFLINE]))
            for code in ["a", "b", "c", "d", "", None] for day in days if draw.random() < 0.8 for _ in range(draw.choice([1, 1, 2]))]
    rows.append(listing("", 5, pt=f"{days[3]}000000"))
    listings = spark.createDataFrame(rows, schemas.LISTINGS).cache()
    whole = follow_up.update_price_history(spark, listings, f"{scratch}/whole")
    expected = sorted(map(tuple, whole.collect()))
    assert sum(r[3] for r in expected) == listings.where("house_code <> ''").select("house_code", "pt").distinct().count()
    for k, order in enumerate(itertools.islice(itertools.permutations(days), 7, 120, 40)):
        # one day arrives with other rows first, and is merged again
        wrong = listings.withColumn("rent_price_listing", F.lit(1.0))
        follow_up.update_price_history(spark, wrong, f"{scratch}/{k}", [order[1]])
        for day in order:
            merged = follow_up.update_price_history(spark, listings, f"{scratch}/{k}", [day])
        assert sorted(map(tuple, merged.collect())) == expected
    assert sorted(map(tuple, follow_up.update_price_history(spark, listings, f"{scratch}/whole").collect())) == expected
