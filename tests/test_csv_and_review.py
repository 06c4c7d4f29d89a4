"""Text round trips, report files, and seeded samples with row identity."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pricefence.config import REPORT_HEADERS_ZH
from pricefence.operators import review
from pricefence.sources import csv as csvio
from pricefence.sources import schemas


def test_hits_export_round_trip_keeps_everything(spark, scratch):
    # made-up awkward field values for the test
    odd = ['a,b', 'say "hi"', "tab\there", "line\nbreak", "  outer  ", "", None, "全角，逗号", "\\N", '""']
    cols = schemas.ENRICHED_HITS.fieldNames()
    base = {c: None for c in cols}
    rows = []
    for i, v in enumerate(odd):
        r = dict(base, full_name=v, contact_number="0101234567", house_code=f"BJ{i}",
                 rent_price_listing=1234.5678901234567, rent_area=0.1 + 0.2, hdic_district_id=i, pt="20240131000000")
        rows.append(tuple(r[c] for c in cols))
    df = spark.createDataFrame(rows, schemas.ENRICHED_HITS)
    path = f"{scratch}/hits"
    csvio.export_hits(df.repartition(3), path)
    back = csvio.read_hits(spark, path, schemas.ENRICHED_HITS)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def _report(spark, n):
    rows = [("北京市", "合租", f"u{i}", f"RU{i}", "m, Ltd", "b", "s", "g", "c", "0101", 20.0, 900.0 + i,
             1500.0, 3500.0, 1500.0, 3500.0, 0.6, 0.26, 0.6, 0.26, 9, 10, "t1", "t2", "20240131000000")
            for i in range(n)]
    return spark.createDataFrame(rows, schemas.REPORT)


def test_report_file_named_for_zero_one_and_many_rows(spark, scratch):
    for n in (0, 1, 3):
        out = f"{scratch}/r{n}"
        written = csvio.write_report_files(_report(spark, n), out, REPORT_HEADERS_ZH, ["20240131"])
        name, rows = written["20240131"]
        assert rows == n
        assert name == f"价格异常_规则策略命中{n}套北京合租房源_pt20240131.csv"
        with open(os.path.join(out, "date=20240131", name), encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        assert lines[0].split(",") == list(REPORT_HEADERS_ZH)
        assert len(lines) == n + 1
        back = csvio.read_report_files(spark, out, schemas.REPORT, REPORT_HEADERS_ZH)
        assert back.count() == n


def test_sample_is_exact_seeded_and_partition_free(spark):
    base = spark.createDataFrame([(i % 5, "x") for i in range(40)], "k int, v string")
    a = review.seeded_sample(base.repartition(1), 10, 3).select(review.ROW_ID).collect()
    b = review.seeded_sample(base.repartition(7), 10, 3).select(review.ROW_ID).collect()
    assert len(a) == 10 and sorted(a) == sorted(b)
    assert review.seeded_sample(base, 100, 3).count() == 40
    both_copies = review.seeded_sample(spark.createDataFrame([(1, "x"), (1, "x")], "k int, v string"), 2, 1)
    assert both_copies.count() == 2


def test_g15_review_flags(spark):
    rows = review.with_row_identity(spark.createDataFrame([("a", 0.9), ("b", 0.5), ("c", 0.7)], "id string, r double"))
    sample = rows.where(F.col("id").isin("a", "b"))
    merged = review.review_flags(rows, sample, F.col("r") < 0.8, 2)
    got = {r["id"]: (r["in_sample"], r["is_severe"]) for r in merged.collect()}
    assert got == {"a": (1, 0), "b": (1, 1), "c": (0, 1)}


def test_manifest_for_zero_and_one_row(spark):
    for n in (0, 1):
        m = csvio.report_manifest(_report(spark, n), "20240131").first()
        assert m["row_count"] == n and m["run_date"] == "20240131"
        assert m["file_name"] == f"价格异常_规则策略命中{n}套北京合租房源_pt20240131.csv"


def test_rerun_of_a_date_replaces_its_file(spark, scratch):
    out = f"{scratch}/rerun"
    csvio.write_report_files(_report(spark, 3), out, REPORT_HEADERS_ZH, ["20240131"])
    csvio.write_report_files(_report(spark, 0), out, REPORT_HEADERS_ZH, ["20240131"])
    names = [n for n in os.listdir(f"{out}/date=20240131") if n.endswith(".csv")]
    assert names == ["价格异常_规则策略命中0套北京合租房源_pt20240131.csv"]
    csvio.write_report_files(_report(spark, 2), out, REPORT_HEADERS_ZH, ["20240131"])
    names = [n for n in os.listdir(f"{out}/date=20240131") if n.endswith(".csv")]
    assert names == ["价格异常_规则策略命中2套北京合租房源_pt20240131.csv"]


def test_materialize_counts_empty_and_nonempty(spark):
    from pricefence.sources.storage import materialize

    empty = spark.createDataFrame([], "a int, b string")
    table, rows = materialize(empty, "empty")
    assert rows == 0 and table.count() == 0
    table, rows = materialize(spark.range(10).withColumnRenamed("id", "a").where("a % 2 = 0"), "even")
    assert rows == 5 and table.count() == 5


def test_overlap_and_severe_only_by_identity(spark):
    rows = review.with_row_identity(spark.createDataFrame([("a", 0.9), ("b", 0.5), ("c", 0.7)], "id string, r double"))
    sample = rows.where(F.col("id").isin("a", "b"))
    severe = rows.where(F.col("r") < 0.8)
    assert sorted(r["id"] for r in review.review_overlap(sample, severe).collect()) == ["b"]
    assert sorted(r["id"] for r in review.severe_only(sample, severe).collect()) == ["c"]


def test_snapshot_table_rerun_drops_stale_rows(spark, scratch):
    from pricefence.sources.storage import write_snapshots

    path = f"{scratch}/snap"
    two = spark.createDataFrame([(1, "20240130000000"), (2, "20240131000000")], "v int, pt string")
    assert write_snapshots(two, path, ["20240130000000", "20240131000000"]).count() == 2
    # the second snapshot is re-run and now has no rows; the first is untouched
    none = spark.createDataFrame([], "v int, pt string")
    assert write_snapshots(none, path, ["20240131000000"]).count() == 0
    left = spark.read.parquet(path).collect()
    assert [(r["v"], str(r["pt"])) for r in left] == [(1, "20240130000000")]
