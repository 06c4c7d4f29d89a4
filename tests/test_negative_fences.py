"""Low-price rows with a fence at or below zero, on hand-built tables that have some."""

from __future__ import annotations

from pricefence.plans import jobs
from tables import DATE, TEST_KEY, make_tables, one_group

NAMES = ("listings", "rent_units", "code_map", "businesses", "brands", "contacts")


def test_dear_listing_above_a_negative_fence_is_returned(spark, scratch):
    tables = make_tables(spark, one_group([100, 200, 300, 3000, 4000, 5000, 20000]))
    for name in NAMES:
        getattr(tables, name).write.parquet(f"{scratch}/{name}.parquet")
    rows = jobs.negative_fence_hits(spark, scratch, date=DATE, key=TEST_KEY).collect()
    assert [r["rent_price_listing"] for r in rows] == [20000.0]
    assert rows[0]["low_price_brand_beijing"] < 0 and rows[0]["price_low_brand_bili"] < 0
