"""Reports of many markets against one-market runs."""

from __future__ import annotations

import pytest

from compare import diff_multisets
from pricefence.config import DEFAULT, MARKETS
from pricefence.plans import jobs, markets
from pricefence.sources import storage
from tables import SHARED_TABLES_KEY


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_each_market_equals_a_run_of_its_own(spark, data_dir, scratch, scale):
    tables = f"{data_dir}/{scale}"
    found = markets.market_report_run(spark, tables, MARKETS[::-1], key=SHARED_TABLES_KEY, output_dir=scratch)
    alone, names = [], []
    for market in MARKETS:
        rule = DEFAULT.with_(rent_type=market.rent_type, k=market.k, min_width=market.min_width)
        rows = jobs.low_price_report(spark, tables, city=market.city, key=SHARED_TABLES_KEY, labels=market.labels, rule=rule).collect()
        alone += [tuple(r) for r in rows]
        names.append(f"价格异常_规则策略命中{len(rows)}套{market.labels.file}房源_pt20250612.csv")
    assert found.columns[:3] == ["city", "rental_type", "listing_url"] and len(found.columns) == 25
    assert diff_multisets([tuple(r) for r in found.collect()], alone) is None and alone
    files = [storage.list_names(spark, f"{scratch}/date=20250612/market={i}") for i in range(3)]
    assert [[n for n in names_ if n.endswith(".csv")] for names_ in files] == [[n] for n in names[::-1]]
