"""Hand-checkable cases of the band rule: boundaries, NULLs, duplicates, cities."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricefence.config import DEFAULT
from pricefence.plans.rental import RuleRun
from tables import DATE, G1_PRICES, OFFLINE, PT, TEST_KEY, listing, make_tables, one_group


def run_for(spark, rows, **kw):
    return RuleRun(spark, make_tables(spark, rows, **kw), DATE, DEFAULT, TEST_KEY)


def prices(df, col="rent_price_listing"):
    return sorted(r[0] for r in df.select(col).collect())


def band(run):
    b = run.brand_bands.first()
    return None if b is None else (b["q1"], b["q3"], b["low_price_brand_beijing"], b["high_price_brand_beijing"])


def test_g1_band_hits_low_and_severe(spark):
    run = run_for(spark, one_group(G1_PRICES))
    assert band(run) == (2000.0, 3000.0, 1500.0, 3500.0)
    assert prices(run.strong_hits) == [600, 1200, 1400, 3600, 9000]
    assert prices(run.low_hits) == [600, 1200, 1400]
    assert prices(run.severe_hits) == [600]
    assert prices(run.low_price_report(), "price") == [600, 1200, 1400]


@pytest.mark.parametrize("third, kept", [(1150, False), (1151, True)])
def test_g2_g3_width_gate_is_strict(spark, third, kept):
    run = run_for(spark, one_group([1000, 1100, third, 5000]))
    if kept:
        assert band(run) == (1000.0, 1151.0, 924.5, 1226.5)
        assert prices(run.strong_hits) == [5000]
        assert run.low_hits.count() == 0
    else:
        assert band(run) is None
        assert run.strong_hits.count() == 0


def test_g4_negative_fence_reports_dear_listing_as_low(spark):
    run = run_for(spark, one_group([100, 200, 1000, 9000]))
    assert band(run)[2] == -350.0
    assert prices(run.strong_hits) == [9000]
    assert prices(run.low_hits) == [9000]
    assert prices(run.severe_hits) == [9000]
    safe = RuleRun(spark, make_tables(spark, one_group([100, 200, 1000, 9000])), DATE,
                   DEFAULT.with_(positive_fences_only=True), TEST_KEY)
    assert safe.low_hits.count() == 0


def test_g5_zero_fence_never_raises(spark):
    run = run_for(spark, one_group([500, 1000, 1500, 9000]))
    assert band(run)[2] == 0.0
    assert prices(run.strong_hits) == [9000]
    r = run.fence_ratios.first()
    assert r["price_low_brand_bili"] is None and r["price_low_bizcircle_bili"] is None
    assert run.low_hits.count() == 0


def test_g6_interpolated_quartiles(spark):
    run = run_for(spark, one_group([1000, 2000, 3000, 4000, 5000]))
    assert band(run) == (1250.0, 3750.0, 0.0, 5000.0)
    assert run.strong_hits.count() == 0


def test_g7_single_listing_has_no_band(spark):
    run = run_for(spark, one_group([1500]))
    assert band(run) is None


def test_g8_offline_listing_counts_but_is_no_hit(spark):
    rows = one_group(G1_PRICES)
    rows[0] = listing("BJ0000", 600, status=OFFLINE)
    run = run_for(spark, rows)
    assert band(run) == (2000.0, 3000.0, 1500.0, 3500.0)
    assert run.brand_bands.first()["house_number_brand_beijing"] == 20
    assert prices(run.strong_hits) == [1200, 1400, 3600, 9000]


def test_g9_null_price_counted_not_used(spark):
    run = run_for(spark, one_group(G1_PRICES) + [listing("BJ9999", None)])
    assert run.brand_bands.first()["house_number_brand_beijing"] == 21
    assert band(run) == (2000.0, 3000.0, 1500.0, 3500.0)
    assert prices(run.strong_hits) == [600, 1200, 1400, 3600, 9000]


def test_g9b_nan_price_is_treated_as_missing(spark):
    run = run_for(spark, one_group(G1_PRICES) + [listing("BJ9999", float("nan"))])
    assert band(run) == (2000.0, 3000.0, 1500.0, 3500.0)
    flags = run.outlier_flags.where(F.col("house_code") == "BJ9999").first()
    assert flags["brand_outlier"] is None


def test_g10_units_doubled_wrong_state_missing(spark):
    rows = one_group(G1_PRICES)
    units = [(r[7], 2, PT) for r in rows[3:]]
    units += [(rows[0][7], 2, PT), (rows[0][7], 2, PT), (rows[1][7], 1, PT)]
    run = run_for(spark, rows, units=units)
    assert prices(run.low_price_report(), "price") == [600, 600]


def test_g11_empty_lookups_keep_hits(spark):
    run = run_for(spark, one_group(G1_PRICES), code_map=[], businesses=[], brands=[], contacts=[])
    out = run.enriched_strong_hits
    assert out.count() == 5
    for c in ("business_id", "full_name", "apartment_code", "main_contacts_name", "brand_name",
              "contact_name", "contact_number"):
        assert out.where(F.col(c).isNotNull()).count() == 0


def test_g12_mixed_sides_is_a_strong_hit_but_not_low(spark):
    brand_rows = [listing(f"BJ{i:04d}", p, area=1000 + i) for i, p in enumerate(G1_PRICES * 3)]
    area_rows = [listing(f"BJA{i:03d}", p, brand="B2", area=7) for i, p in enumerate([400, 500, 700, 800, 900, 1000])]
    target = listing("BJT", 1200, area=7)
    run = run_for(spark, brand_rows + area_rows + [target])
    a = run.area_bands.where(F.col("hdic_bizcircle_id") == 7).first()
    assert a["high_price_bizcircle_beijing"] < 1200
    b = run.brand_bands.where(F.col("app_source_brand") == "B1").first()
    assert b["low_price_brand_beijing"] > 1200
    hits = run.strong_hits.where(F.col("house_code") == "BJT")
    assert hits.count() == 1
    assert run.low_hits.where(F.col("house_code") == "BJT").count() == 0


def test_g13_null_brand_source_area(spark):
    rows = one_group(G1_PRICES)
    rows += [listing("BJN1", 100, brand=None), listing("BJN2", 100, source=None), listing("BJN3", 100, area=None)]
    run = run_for(spark, rows)
    codes = {r[0] for r in run.population.select("house_code").collect()}
    assert "BJN1" not in codes and "BJN2" not in codes and "BJN3" in codes
    assert run.brand_bands.first()["house_number_brand_beijing"] == 21
    assert run.strong_hits.where(F.col("house_code") == "BJN3").count() == 0


def test_g14_listing_urls(spark):
    from pricefence.functions.urls import listing_url
    df = spark.createDataFrame([("BJ123",), ("",), (None,), ("bj12 ",), ("X",), ("上海1",)], "c string")
    got = [r[0] for r in df.select(listing_url("c", "http://m.example.com/")).collect()]
    assert got == ["http://m.example.com/BJ/zufang/BJ123.html", "", "",
                   "http://m.example.com/bj/zufang/bj12 .html", "http://m.example.com/X/zufang/X.html",
                   "http://m.example.com/上海/zufang/上海1.html"]


def test_g18_bands_kept_apart_by_city(spark):
    bj = [listing(f"BJ{i:04d}", p) for i, p in enumerate(G1_PRICES)]
    sh = [listing(f"SH{i:04d}", p * 3, city="310000") for i, p in enumerate(G1_PRICES)]
    run = RuleRun(spark, make_tables(spark, bj + sh), DATE, DEFAULT.with_(city=None), TEST_KEY)
    assert run.brand_bands.count() == 2
    hits = run.strong_hits
    assert hits.count() == 10
    assert hits.select("house_code").distinct().count() == 10


def test_duplicate_rows_stay_duplicated(spark):
    unique = one_group(G1_PRICES)
    rows = unique + [unique[0]]
    code_map = [(r[0], 7, "AP1", PT) for r in unique]
    contacts = [(r[0], r[5], r[6], "n", "1", PT) for r in unique]
    run = run_for(spark, rows, units=[(r[7], 2, PT) for r in unique], code_map=code_map, contacts=contacts)
    assert prices(run.strong_hits).count(600) == 2
    assert prices(run.low_price_report(), "price").count(600) == 2
    # a doubled lookup key multiplies the rows again
    run2 = run_for(spark, rows, units=[(r[7], 2, PT) for r in unique], code_map=code_map + code_map[:1],
                   contacts=contacts)
    assert prices(run2.low_price_report(), "price").count(600) == 4


def test_listing_url_counts_characters_not_bytes(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from pricefence.functions.urls import listing_url

    prefix = "http://m.example.com/"

    def expected(code):
        return "" if code is None or code == "" else f"{prefix}{code[:2]}/zufang/{code}.html"

    @settings(max_examples=10, deadline=None)
    @given(st.lists(st.one_of(st.none(), st.text(min_size=0, max_size=6)), min_size=1, max_size=20))
    def check(codes):
        df = spark.createDataFrame([(c,) for c in codes], "c string")
        got = [r[0] for r in df.select(listing_url("c", prefix)).collect()]
        assert got == [expected(c) for c in codes]

    check()
