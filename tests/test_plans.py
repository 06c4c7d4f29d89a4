"""Plan shape: pushed filters, pruned columns, no Python evaluation, no cartesian products."""

from __future__ import annotations

import pytest

from tables import SHARED_TABLES_KEY
from pricefence.plans import jobs


@pytest.fixture(autouse=True)
def contact_key(monkeypatch):
    monkeypatch.setenv("PRICEFENCE_CONTACT_KEY", SHARED_TABLES_KEY)


def plan_text(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", [jobs.strong_hits, jobs.brand_bands, jobs.low_price_report, jobs.outlier_flags,
                                 jobs.listing_details, jobs.band_parameter_sweep])
def test_no_python_no_cartesian(spark, data_dir, scratch, job):
    kwargs = {"output_dir": scratch} if job in (jobs.brand_bands, jobs.low_price_report) else {}
    text = plan_text(job(spark, f"{data_dir}/sf0.001", **kwargs))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_population_scan_is_pushed_and_pruned(spark, data_dir):
    df = jobs.peer_population(spark, f"{data_dir}/sf0.001").select("house_code", "rent_price_listing")
    text = plan_text(df)
    pushed = text.split("PushedFilters: ")[1].split("\n")[0]
    assert "EqualTo(pt," in pushed and "EqualTo(rent_type," in pushed and "EqualTo(hdic_city_id," in pushed
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "house_code" in schema and "app_plat_ctime" not in schema and "rent_area" not in schema


def test_partitioned_layout_prunes_snapshots(spark, data_dir, scratch):
    from pricefence.sources import schemas

    src = f"{data_dir}/sf0.001"
    for name, schema in schemas.INPUTS.items():
        spark.read.schema(schema).parquet(f"{src}/{name}.parquet").write.partitionBy("pt").parquet(
            f"{scratch}/{name}.parquet")
    flat = jobs.strong_hits(spark, src)
    parted = jobs.strong_hits(spark, scratch)
    assert sorted(map(tuple, flat.collect())) == sorted(map(tuple, parted.collect()))
    text = plan_text(jobs.peer_population(spark, scratch))
    assert "PartitionFilters: [isnotnull(pt" in text and "(pt#" in text.split("PartitionFilters: ")[1].split("\n")[0]
