"""Interpolating quartiles: hand values, partition independence, brute-force agreement."""

from __future__ import annotations

import math

from hypothesis import given, settings
from pyspark.sql import functions as F
from hypothesis import strategies as st

from pricefence.operators.quartiles import approx_quartiles, interpolated_quartiles


def brute(values, p):
    xs = sorted(v for v in values if v is not None and not math.isnan(v))
    n = len(xs)
    if n == 0:
        return None
    distinct = sorted(set(xs))
    c, prev_c, prev_x = 0, 0, None
    for x in distinct:
        w = xs.count(x)
        c += w
        if c >= p * n:
            return x if prev_x is None else prev_x + (p * n - prev_c) * (x - prev_x) / w
        prev_c, prev_x = c, x
    raise AssertionError


def quartiles(spark, groups, partitions=4, resolution=200.0):
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals]
    df = spark.createDataFrame(rows, "g string, v double").repartition(partitions)
    out = interpolated_quartiles(df, ["g"], "v", resolution=resolution).collect()
    return {r["g"]: (r["q1"], r["q3"], r["price_count"]) for r in out}


def test_hand_values(spark):
    got = quartiles(spark, {"a": [1000, 2000, 3000, 4000, 5000], "b": [1500], "c": [1000, 2000, 3000, 4000]})
    assert got["a"][:2] == (1250.0, 3750.0)
    assert got["b"][:2] == (1500.0, 1500.0)
    assert got["c"][:2] == (1000.0, 3000.0)


def test_g19_ties_do_not_depend_on_partitioning(spark):
    vals = [1000.0] + [2000.0] * 6 + [3000.0]
    for parts in (1, 2, 8):
        q1, q3, n = quartiles(spark, {"t": vals}, parts)["t"]
        assert n == 8
        assert math.isclose(q1, 1166.6666666666667) and math.isclose(q3, 1833.3333333333333)


def test_null_group_and_nan_values(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("x", float("nan")), ("x", None), ("x", 5.0)],
                               "g string, v double")
    got = {r["g"]: (r["q1"], r["q3"], r["price_count"]) for r in interpolated_quartiles(df, ["g"], "v").collect()}
    assert got[None] == (1.0, 2.0, 2)
    assert got["x"] == (5.0, 5.0, 1)


values = st.lists(st.one_of(st.integers(-5, 400).map(lambda i: float(i * 10)),
                            st.floats(-1e4, 1e5, allow_nan=False)), min_size=1, max_size=40)


@settings(max_examples=25, deadline=None)
@given(st.dictionaries(st.sampled_from(["a", "b", "c"]), values, min_size=1), st.sampled_from([0.01, 200.0, 1e4]))
def test_matches_brute_force_for_any_bucket_resolution(spark, groups, resolution):
    got = quartiles(spark, groups, 3, resolution)
    for g, vals in groups.items():
        q1, q3, n = got[g]
        assert n == len(vals)
        assert math.isclose(q1, brute(vals, 0.25), rel_tol=1e-12, abs_tol=1e-9)
        assert math.isclose(q3, brute(vals, 0.75), rel_tol=1e-12, abs_tol=1e-9)


def test_approx_quartiles_stay_within_rank_error(spark):
    import random
    rnd = random.Random(7)
    vals = [float(rnd.randint(100, 20000)) for _ in range(5000)]
    df = spark.createDataFrame([("g", v) for v in vals], "g string, v double")
    r = approx_quartiles(df, ["g"], "v", accuracy=10000).first()
    ys, n = sorted(vals), len(vals)
    for p, q in ((0.25, r["q1"]), (0.75, r["q3"])):
        a = max(1, math.floor((p - 0.01) * n))
        b = min(n, math.ceil((p + 0.01) * n))
        assert ys[a - 1] <= q <= ys[b - 1]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=2, max_size=60))
def test_buckets_preserve_order(spark, xs):
    from pricefence.operators.quartiles import value_bucket

    df = spark.createDataFrame([(float(x),) for x in xs], "x double")
    pairs = sorted((r["x"], r["b"]) for r in df.select("x", value_bucket(F.col("x")).alias("b")).collect())
    buckets = [b for _, b in pairs]
    assert buckets == sorted(buckets)
    assert all((b == 0) == (x == 0) for x, b in pairs)
