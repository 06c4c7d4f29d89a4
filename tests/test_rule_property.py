"""The band rule against a brute-force version on random small tables (made up for the test)."""

from __future__ import annotations

import math
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from pricefence.config import DEFAULT
from pricefence.plans.rental import RuleRun
from tables import DATE, OFFLINE, ONLINE, TEST_KEY, listing, make_tables


def quantile(values, p):
    xs = sorted(values)
    n = len(xs)
    c, prev_c, prev_x = 0, 0, None
    for x in sorted(set(xs)):
        w = xs.count(x)
        c += w
        if c >= p * n:
            return x if prev_x is None else prev_x + (p * n - prev_c) * (x - prev_x) / w
        prev_c, prev_x = c, x


def bands(rows, key):
    groups = {}
    for r in rows:
        groups.setdefault(key(r), []).append(r["price"])
    out = {}
    for g, prices in groups.items():
        ok = [p for p in prices if p is not None and not math.isnan(p)]
        if not ok:
            continue
        q1, q3 = quantile(ok, 0.25), quantile(ok, 0.75)
        if 2 * (q3 - q1) > 300:
            out[g] = (q1 - 0.5 * (q3 - q1), q3 + 0.5 * (q3 - q1))
    return out


price = st.one_of(st.none(), st.just(float("nan")), st.integers(-2, 60).map(lambda i: float(i * 100)),
                  st.floats(-500, 8000, allow_nan=False))
row = st.fixed_dictionaries({"brand": st.sampled_from(["B1", "B2", "B3"]),
                             "area": st.one_of(st.none(), st.sampled_from([1, 2])),
                             "online": st.booleans(), "price": price})


@settings(max_examples=12, deadline=None)
@given(st.lists(row, min_size=1, max_size=40))
def test_strong_hits_match_brute_force(spark, rows):
    brand_bands = bands(rows, lambda r: r["brand"])
    area_bands = bands(rows, lambda r: r["area"])
    expected = Counter()
    for i, r in enumerate(rows):
        p = r["price"]
        if not r["online"] or p is None or math.isnan(p) or r["area"] is None:
            continue
        b, a = brand_bands.get(r["brand"]), area_bands.get(r["area"])
        if b and a and (p < b[0] or p > b[1]) and (p < a[0] or p > a[1]):
            expected[f"BJ{i:03d}"] += 1
    listings = [listing(f"BJ{i:03d}", r["price"], brand=r["brand"], area=r["area"],
                        status=ONLINE if r["online"] else OFFLINE) for i, r in enumerate(rows)]
    run = RuleRun(spark, make_tables(spark, listings), DATE, DEFAULT, TEST_KEY)
    got = Counter(r["house_code"] for r in run.strong_hits.collect())
    assert got == expected
