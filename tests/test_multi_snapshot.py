"""Jobs over every snapshot: restartable backfill, streaming equals backfill, idempotent history."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import diff_multisets
from tables import SHARED_TABLES_KEY
from pricefence.plans import backfill, jobs
from pricefence.sources.snapshot import read_table
from pricefence.streaming.report_stream import report_stream


@pytest.fixture(autouse=True)
def contact_key(monkeypatch):
    monkeypatch.setenv("PRICEFENCE_CONTACT_KEY", SHARED_TABLES_KEY)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_backfill_equals_daily_reports_and_restarts(spark, data_dir, scratch):
    sf = f"{data_dir}/sf0.01"
    out = f"{scratch}/backfill"
    all_rows = backfill.report_backfill(spark, sf, output_dir=out)
    other = backfill.report_backfill(spark, sf, city="310000", output_dir=out, dates_per_group=2)
    fresh = backfill.report_backfill(spark, sf, city="310000", output_dir=f"{scratch}/fresh")
    assert diff_multisets(rows(other), rows(fresh)) is None
    given = out
    out = backfill.settings_folder(given, backfill._cfg())
    dates = sorted(n[5:] for n in os.listdir(out) if n.startswith("date="))
    assert len(dates) == 4
    for d in dates:
        alone = jobs.low_price_report(spark, sf, date=d, output_dir=f"{scratch}/alone")
        assert diff_multisets(rows(all_rows.where(F.col("pt") == d + "000000")), rows(alone)) is None
        names = [n for n in os.listdir(f"{out}/date={d}") if n.endswith(f"_pt{d}.csv")]
        assert len(names) == 1
        assert names[0] == f"价格异常_规则策略命中{alone.count()}套北京合租房源_pt{d}.csv"
    # a stop that left the last date partial: its named file never appeared
    partial = dates[-1]
    named = [n for n in os.listdir(f"{out}/date={partial}") if n.endswith(".csv")][0]
    os.rename(f"{out}/date={partial}/{named}", f"{out}/date={partial}/part-00000-left-by-stop.csv")
    kept = {d: os.stat(f"{out}/date={d}").st_mtime_ns for d in dates[:-1]}
    again = backfill.report_backfill(spark, sf, output_dir=given)
    assert diff_multisets(rows(again), rows(all_rows)) is None
    assert {d: os.stat(f"{out}/date={d}").st_mtime_ns for d in dates[:-1]} == kept
    assert os.listdir(f"{out}/date={partial}").count(named) == 1
    assert not os.path.exists(f"{out}/date={partial}/part-00000-left-by-stop.csv")


def test_stream_with_late_rows_and_a_restart_equals_backfill(spark, data_dir, scratch):
    sf = f"{data_dir}/sf0.01"
    src = f"{scratch}/arrivals"
    listings = read_table(spark, sf, "listings").withColumn("_pos", F.monotonically_increasing_id())
    # deliver in slices; the last one holds rows of the first snapshot (late rows)
    first_pt = listings.agg(F.min("pt")).first()[0]
    late = listings.where((F.col("pt") == first_pt) & (F.col("_pos") % 5 == 0))
    on_time = listings.join(late.select("_pos"), "_pos", "left_anti")
    on_time = on_time.withColumn("_slice", F.ntile(4).over(Window.orderBy("_pos")))

    def deliver(df):
        df.drop("_pos", "_slice").coalesce(1).write.mode("append").parquet(src)

    for i in (1, 2):
        deliver(on_time.where(F.col("_slice") == i))
    report_stream(spark, src, sf, f"{scratch}/stream")
    # the stream stopped; more files arrive, then it restarts from its checkpoint
    for i in (3, 4):
        deliver(on_time.where(F.col("_slice") == i))
    deliver(late)
    streamed = report_stream(spark, src, sf, f"{scratch}/stream")
    batch = backfill.report_backfill(spark, sf, output_dir=f"{scratch}/bf")
    assert diff_multisets(rows(streamed), rows(batch)) is None
    # a restart with nothing new changes nothing
    again = report_stream(spark, src, sf, f"{scratch}/stream")
    assert diff_multisets(rows(again), rows(batch)) is None


def test_hit_history_takes_snapshots_in_any_order(spark, data_dir, scratch):
    sf = f"{data_dir}/sf0.01"
    whole = rows(backfill.hit_history(spark, sf, output_dir=f"{scratch}/whole"))
    assert whole
    out = f"{scratch}/history"
    first = backfill.hit_history(spark, sf, output_dir=out)
    assert diff_multisets(rows(first), whole) is None
    folder = backfill.settings_folder(out, backfill._cfg())
    days = sorted(os.listdir(folder))
    assert len(days) == 4
    # a snapshot between others was cut short before its success marker, so it is stored last
    attempt = os.listdir(f"{folder}/{days[1]}")[0]
    os.rename(f"{folder}/{days[1]}/{attempt}/_SUCCESS", f"{folder}/{days[1]}/{attempt}/_STOPPED")
    assert diff_multisets(rows(backfill.hit_history(spark, sf, output_dir=out)), whole) is None
    assert len(os.listdir(f"{folder}/{days[1]}")) == 2


def test_all_city_matches_each_city(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    every = backfill.all_city_strong_hits(spark, sf)
    cities = [r[0] for r in every.select("hdic_city_id").distinct().collect()]
    assert len(cities) > 1
    for c in cities:
        alone = jobs.enriched_strong_hits(spark, sf, city=c).count()
        assert every.where(F.col("hdic_city_id") == c).count() == alone


def test_late_rows_judge_earlier_listings_anew_when_fences_move(spark, scratch):
    from tables import TEST_KEY, listing, make_tables
    # Made-up prices: the first rows leave "low" inside its bands, the late ones narrow them around 3000.
    low = listing("BJlow", 1500)
    wide = [listing(f"BJ{i}", 1000 + 100 * i) for i in range(30)]
    narrow = [listing(f"BJn{i}", 2800 + 10 * i) for i in range(60)]
    # groups of their own that no late row touches
    other = [listing(f"BJo{i}", 2000 + 50 * i, brand="B2", area=2) for i in range(30)] + [listing("BJolow", 300, brand="B2", area=2)]
    arrivals = [[low, *wide, *other], narrow, [listing("BJoff", 5, status="202300000002", brand=None)]]
    tables = make_tables(spark, [row for rows_ in arrivals for row in rows_])
    for name in ("listings", "rent_units", "code_map", "businesses", "brands", "contacts"):
        getattr(tables, name).write.parquet(f"{scratch}/all/{name}.parquet")
    seen = []
    for rows_ in arrivals:
        spark.createDataFrame(rows_, tables.listings.schema).write.mode("append").parquet(f"{scratch}/arrivals")
        reports = report_stream(spark, f"{scratch}/arrivals", f"{scratch}/all", f"{scratch}/out", key=TEST_KEY)
        seen.append({r.unit_id for r in reports.collect()})
    assert "UBJlow" not in seen[0] and "UBJlow" in seen[1] and all("UBJolow" in s for s in seen)
    whole = jobs.low_price_report(spark, f"{scratch}/all", key=TEST_KEY, output_dir=f"{scratch}/whole")
    assert diff_multisets(rows(reports), rows(whole)) is None
