"""Each job against its DuckDB reference SQL, on the shared tables at two scales."""

from __future__ import annotations

import pytest

from compare import diff_multisets, duckdb_rows
from pricefence.plans import backfill, follow_up, jobs, rule_checks
from pricefence.plans import reference_sql as ref

CASES = {
    "peer_population": (jobs.peer_population, ref.PEER_POPULATION_SQL),
    "peer_quartiles": (jobs.peer_quartiles, ref.PEER_QUARTILES_SQL),
    "brand_price_stats": (jobs.brand_price_stats, ref.BRAND_PRICE_STATS_SQL),
    "area_price_stats": (jobs.area_price_stats, ref.AREA_PRICE_STATS_SQL),
    "brand_bands": (jobs.brand_bands, ref.BRAND_BANDS_SQL),
    "area_bands": (jobs.area_bands, ref.AREA_BANDS_SQL),
    "band_parameter_sweep": (jobs.band_parameter_sweep, ref.BAND_PARAMETER_SWEEP_SQL),
    "listing_quality_profile": (jobs.listing_quality_profile, ref.LISTING_QUALITY_PROFILE_SQL),
    "duplicate_listing_rows": (jobs.duplicate_listing_rows, ref.DUPLICATE_LISTING_ROWS_SQL),
    "unit_integrity": (jobs.unit_integrity, ref.UNIT_INTEGRITY_SQL),
    "lookup_key_duplicates": (jobs.lookup_key_duplicates, ref.LOOKUP_KEY_DUPLICATES_SQL),
    "hit_counts_by_brand": (jobs.hit_counts_by_brand, ref.HIT_COUNTS_BY_BRAND_SQL),
    "hit_counts_by_area": (jobs.hit_counts_by_area, ref.HIT_COUNTS_BY_AREA_SQL),
    "low_hits_by_merchant": (jobs.low_hits_by_merchant, ref.LOW_HITS_BY_MERCHANT_SQL),
    "low_hits_by_store": (jobs.low_hits_by_store, ref.LOW_HITS_BY_STORE_SQL),
    "outlier_flags": (jobs.outlier_flags, ref.OUTLIER_FLAGS_SQL),
    "strong_hits": (jobs.strong_hits, ref.STRONG_HITS_SQL),
    "strong_hit_sides": (jobs.strong_hit_sides, ref.STRONG_HIT_SIDES_SQL),
    "unit_checked_hits": (jobs.unit_checked_hits, ref.UNIT_CHECKED_HITS_SQL),
    "listing_urls": (jobs.listing_urls, ref.LISTING_URLS_SQL),
    "band_coverage": (jobs.band_coverage, ref.BAND_COVERAGE_SQL),
    "negative_fence_hits": (jobs.negative_fence_hits, ref.NEGATIVE_FENCE_HITS_SQL),
    "band_history": (backfill.band_history, ref.BAND_HISTORY_SQL),
    "band_drift": (backfill.band_drift, ref.BAND_DRIFT_SQL),
    "hit_changes": (backfill.hit_changes, ref.HIT_CHANGES_SQL),
    "hit_history": (backfill.hit_history, ref.HIT_HISTORY_SQL),
    "merchant_low_share": (jobs.merchant_low_share, ref.MERCHANT_LOW_SHARE_SQL),
    "band_width_profile": (backfill.band_width_profile, ref.BAND_WIDTH_PROFILE_SQL),
    "price_change_hits": (backfill.price_change_hits, ref.PRICE_CHANGE_HITS_SQL),
    "bait_price_listings": (jobs.bait_price_listings, ref.BAIT_PRICE_LISTINGS_SQL),
    "hit_comparables": (follow_up.hit_comparables, ref.HIT_COMPARABLES_SQL),
    "local_band_check": (follow_up.local_band_check, ref.LOCAL_BAND_CHECK_SQL),
    "hit_outcomes": (follow_up.hit_outcomes, ref.HIT_OUTCOMES_SQL),
    "listing_price_history": (follow_up.listing_price_history, ref.LISTING_PRICE_HISTORY_SQL),
    "rolling_band_hits": (rule_checks.rolling_band_hits, ref.ROLLING_BAND_HITS_SQL),
    "independent_band_hits": (rule_checks.independent_band_hits, ref.INDEPENDENT_BAND_HITS_SQL),
    "rule_backtest": (rule_checks.rule_backtest, ref.RULE_BACKTEST_SQL),
    "snapshot_readiness": (rule_checks.snapshot_readiness, ref.SNAPSHOT_READINESS_SQL),
    "band_group_sizes": (jobs.band_group_sizes, ref.BAND_GROUP_SIZES_SQL),
}
KEYED = {"hit_counts_by_brand", "hit_counts_by_area", "low_hits_by_merchant", "low_hits_by_store",
         "negative_fence_hits", "hit_changes", "hit_history"}


@pytest.fixture(autouse=True)
def contact_key(monkeypatch):
    from tables import SHARED_TABLES_KEY
    monkeypatch.setenv("PRICEFENCE_CONTACT_KEY", SHARED_TABLES_KEY)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    job, sql = CASES[name]
    tables = f"{data_dir}/{scale}"
    df = job(spark, tables)
    cols, expected = duckdb_rows(tables, sql)
    assert df.columns == cols
    problem = diff_multisets([tuple(r) for r in df.collect()], expected)
    assert problem is None, problem
