"""Jobs with decrypted contacts against reference SQL for every other column."""

from __future__ import annotations

import os

import pytest

from compare import diff_multisets, duckdb_rows
from pricefence.plans import backfill, jobs
from pricefence.plans import reference_sql as ref

CONTACT_COLUMNS = {"contact_name", "contact_number", "contact", "phone"}

CASES = {
    "enriched_strong_hits": (jobs.enriched_strong_hits, ref.ENRICHED_STRONG_HITS_WITHOUT_CONTACTS_SQL),
    "fence_ratios": (jobs.fence_ratios, ref.FENCE_RATIOS_WITHOUT_CONTACTS_SQL),
    "severe_low_hits": (jobs.severe_low_hits, ref.SEVERE_LOW_HITS_WITHOUT_CONTACTS_SQL),
    "low_price_report": (jobs.low_price_report, ref.LOW_PRICE_REPORT_WITHOUT_CONTACTS_SQL),
    "high_price_report": (jobs.high_price_report, ref.HIGH_PRICE_REPORT_WITHOUT_CONTACTS_SQL),
    "positive_fence_low_report": (jobs.positive_fence_low_report, ref.POSITIVE_FENCE_LOW_REPORT_WITHOUT_CONTACTS_SQL),
    "report_backfill": (backfill.report_backfill, ref.REPORT_BACKFILL_WITHOUT_CONTACTS_SQL),
    "all_city_strong_hits": (backfill.all_city_strong_hits, ref.ALL_CITY_STRONG_HITS_WITHOUT_CONTACTS_SQL),
    "all_city_low_price_report": (backfill.all_city_low_price_report,
                                  ref.ALL_CITY_LOW_PRICE_REPORT_WITHOUT_CONTACTS_SQL),
    "listing_details": (jobs.listing_details, ref.LISTING_DETAILS_WITHOUT_CONTACTS_SQL),
    "hits_csv_roundtrip": (jobs.hits_csv_roundtrip, ref.ENRICHED_STRONG_HITS_WITHOUT_CONTACTS_SQL),
}


@pytest.fixture(autouse=True)
def contact_key(monkeypatch):
    from tables import SHARED_TABLES_KEY
    monkeypatch.setenv("PRICEFENCE_CONTACT_KEY", SHARED_TABLES_KEY)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql_apart_from_contacts(spark, data_dir, scale, name):
    job, sql = CASES[name]
    tables = f"{data_dir}/{scale}"
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    df = job(spark, tables)
    df = df.select(*[c for c in df.columns if c not in CONTACT_COLUMNS])
    cols, expected = duckdb_rows(tables, sql)
    assert df.columns == cols
    problem = diff_multisets([tuple(r) for r in df.collect()], expected)
    assert problem is None, problem
