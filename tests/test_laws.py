"""Laws of the jobs that decrypt contacts or sample, checked on the shared tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import diff_multisets
from tables import SHARED_TABLES_KEY
from pricefence.plans import backfill, jobs

SF = "sf0.01"


@pytest.fixture(autouse=True)
def contact_key(monkeypatch):
    monkeypatch.setenv("PRICEFENCE_CONTACT_KEY", SHARED_TABLES_KEY)


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], SF)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_report_is_the_low_fence_ratio_rows(spark, tables, scratch):
    ratios = jobs.fence_ratios(spark, tables)
    report = jobs.low_price_report(spark, tables, output_dir=scratch)
    low = ratios.where((F.col("price_low_bizcircle_bili") < 1) & (F.col("price_low_brand_bili") < 1))
    assert report.count() == low.count()
    assert ratios.count() == jobs.enriched_strong_hits(spark, tables, output_dir=scratch).count()
    severe = jobs.severe_low_hits(spark, tables)
    assert Counter(map(tuple, severe.select("house_code", "rent_unit_code").collect())) <= \
        Counter(map(tuple, low.select("house_code", "rent_unit_code").collect()))
    pos = jobs.positive_fence_low_report(spark, tables).count()
    neg = jobs.negative_fence_hits(spark, tables).count()
    assert pos + neg == report.count()
    high = jobs.high_price_report(spark, tables)
    assert high.where((F.col("area_high_ratio") <= 1) | (F.col("brand_high_ratio") <= 1)).count() == 0


def test_review_set_laws(spark, tables, scratch):
    report = jobs.low_price_report(spark, tables, output_dir=f"{scratch}/r")
    n = 4
    got = jobs.review_set(spark, tables, n=n, seed=11, output_dir=f"{scratch}/v")
    total = report.count()
    severe = report.where((F.col("area_low_ratio") < 0.8) & (F.col("brand_low_ratio") < 0.8)).count()
    assert got.where(F.col("in_sample") == 1).count() == min(n, total)
    assert got.where(F.col("is_severe") == 1).count() == severe
    again = jobs.review_set(spark, tables, n=n, seed=11, output_dir=f"{scratch}/v2")
    assert diff_multisets(rows(got), rows(again)) is None
    sample = jobs.review_sample(spark, tables, n=n, seed=11)
    assert sample.count() == min(n, total)
    assert sample.where((F.col("in_sample") != 1) | (F.col("is_severe") != 0)).count() == 0


def test_spot_check_is_a_sub_multiset(spark, tables, scratch):
    hits = jobs.enriched_strong_hits(spark, tables, output_dir=scratch)
    spot = jobs.spot_check_sample(spark, tables, n=7, seed=5)
    assert spot.count() == min(7, hits.count())
    assert Counter(rows(spot)) <= Counter(rows(hits))


def test_csv_round_trip_and_daily_manifest(spark, tables, scratch):
    hits = jobs.enriched_strong_hits(spark, tables, output_dir=f"{scratch}/e")
    back = jobs.hits_csv_roundtrip(spark, tables, output_dir=f"{scratch}/x")
    assert Counter(rows(back)) == Counter(rows(hits))
    manifest = jobs.daily_report_run(spark, tables, output_dir=f"{scratch}/d").first()
    report = jobs.low_price_report(spark, tables, output_dir=f"{scratch}/r")
    assert manifest["row_count"] == report.count()
    assert manifest["file_name"] == f"价格异常_规则策略命中{manifest['row_count']}套北京合租房源_pt{manifest['run_date']}.csv"
    assert os.path.exists(f"{scratch}/d/report/date={manifest['run_date']}/{manifest['file_name']}")


def test_listing_details_covers_every_candidate(spark, tables):
    details = jobs.listing_details(spark, tables)
    cands = jobs.outlier_flags(spark, tables)
    assert details.count() >= cands.count()
    assert details.select("house_code", "app_source_pkid").distinct().count() == \
        cands.select("house_code", "app_source_pkid").distinct().count()


def _acceptable(vals, p):
    ys, n = sorted(vals), len(vals)
    a = max(1, math.floor((p - 0.01) * n))
    b = min(n, math.ceil((p + 0.01) * n))
    return ys[a - 1], ys[b - 1]


@pytest.mark.parametrize("kind", ["brand", "area"])
def test_approx_bands_within_rank_error(spark, tables, kind):
    key = "app_source_brand" if kind == "brand" else "hdic_bizcircle_id"
    band = (jobs.approx_brand_bands if kind == "brand" else jobs.approx_area_bands)(spark, tables)
    pop = jobs.peer_population(spark, tables).where(~F.isnan("rent_price_listing"))
    groups = {}
    for r in pop.select(key, "rent_price_listing").collect():
        if r[1] is not None:
            groups.setdefault(r[0], []).append(r[1])
    got = {r[key]: r for r in band.collect()}
    suffix = "brand" if kind == "brand" else "bizcircle"
    for g, vals in groups.items():
        (l1, h1), (l3, h3) = _acceptable(vals, 0.25), _acceptable(vals, 0.75)
        if g in got:
            r = got[g]
            assert l1 <= r["q1"] <= h1 and l3 <= r["q3"] <= h3
            assert r[f"low_price_{suffix}_beijing"] == r["q1"] - 0.5 * (r["q3"] - r["q1"])
        else:
            assert 2 * (h3 - l1) <= 300 or 2 * (l3 - h1) <= 300


def test_all_city_report_uses_city_code(spark, tables):
    rep = backfill.all_city_low_price_report(spark, tables)
    assert rep.where(F.col("rental_type") != "合租").count() == 0
    beijing = rep.where(F.col("city") == "110000").drop("city")
    alone = jobs.low_price_report(spark, tables, output_dir=None).drop("city")
    assert diff_multisets(rows(beijing), rows(alone)) is None


def test_results_do_not_depend_on_row_order_or_partitioning(spark, data_dir, scratch):
    from pricefence.sources import schemas

    src = os.path.join(data_dir, "sf0.01")
    shuffled = f"{scratch}/shuffled"
    for name, schema in schemas.INPUTS.items():
        (spark.read.schema(schema).parquet(f"{src}/{name}.parquet")
         .orderBy(F.xxhash64(*[F.col(c) for c in schema.fieldNames()])).repartition(5)
         .write.parquet(f"{shuffled}/{name}.parquet"))
    for job in (jobs.enriched_strong_hits, jobs.low_price_report):
        a = job(spark, src, output_dir=f"{scratch}/a")
        b = job(spark, shuffled, output_dir=f"{scratch}/b")
        assert Counter(rows(a)) == Counter(rows(b))
    qa = jobs.peer_quartiles(spark, src)
    qb = jobs.peer_quartiles(spark, shuffled)
    assert Counter(rows(qa)) == Counter(rows(qb))


def test_enriched_contacts_reencrypt_to_stored_values(spark, tables, scratch):
    hits = jobs.enriched_strong_hits(spark, tables, output_dir=scratch)
    key = F.lit(SHARED_TABLES_KEY.encode())

    def enc(c):
        return F.base64(F.aes_encrypt(F.col(c).cast("binary"), key, F.lit("ECB"), F.lit("PKCS")))

    again = hits.where(F.col("contact_number").isNotNull()).select(
        "pt", "house_code", enc("contact_name").alias("n"), enc("contact_number").alias("p"))
    stored = spark.read.parquet(f"{tables}/contacts.parquet").select(
        "pt", "house_code", F.col("contact_name").alias("n"), F.col("contact_number").alias("p"))
    assert again.count() > 0
    assert again.join(stored, ["pt", "house_code", "p"], "left_anti").count() == 0
    named = again.where(F.col("n").isNotNull())
    assert named.join(stored, ["pt", "house_code", "n"], "left_anti").count() == 0


def test_approx_strong_hits_match_brute_force_on_approx_bands(spark, tables):
    brand = {(r["hdic_city_id"], r["app_source_brand"]): (r["low_price_brand_beijing"], r["high_price_brand_beijing"])
             for r in jobs.approx_brand_bands(spark, tables).collect()}
    area = {(r["hdic_city_id"], r["hdic_bizcircle_id"]): (r["low_price_bizcircle_beijing"],
                                                          r["high_price_bizcircle_beijing"])
            for r in jobs.approx_area_bands(spark, tables).collect()}
    expected = Counter()
    for r in jobs.peer_population(spark, tables).where(F.col("house_status") == "202300000001").collect():
        p = r["rent_price_listing"]
        b = brand.get((r["hdic_city_id"], r["app_source_brand"]))
        a = area.get((r["hdic_city_id"], r["hdic_bizcircle_id"])) if r["hdic_bizcircle_id"] is not None else None
        if p is None or math.isnan(p) or b is None or a is None:
            continue
        if (p < b[0] or p > b[1]) and (p < a[0] or p > a[1]):
            expected[(r["house_code"], r["app_source_pkid"], p)] += 1
    got = Counter((r["house_code"], r["app_source_pkid"], r["rent_price_listing"])
                  for r in jobs.approx_strong_hits(spark, tables).collect())
    assert got == expected and sum(got.values()) > 0


def test_sweep_counts_never_rise_with_min_width(spark, tables):
    rows = {(r["k"], r["min_width"]): r for r in jobs.band_parameter_sweep(spark, tables).collect()}
    assert len(rows) == 9
    for k in (0.5, 1.0, 1.5):
        for lo, hi in ((0.0, 300.0), (300.0, 600.0)):
            for col in ("brand_bands", "area_bands", "strong_hit_rows"):
                assert rows[(k, hi)][col] <= rows[(k, lo)][col]
    base = rows[(0.5, 300.0)]
    assert base["brand_bands"] == jobs.brand_bands(spark, tables).count()
    assert base["area_bands"] == jobs.area_bands(spark, tables).count()
    assert base["strong_hit_rows"] == jobs.strong_hits(spark, tables).count()
