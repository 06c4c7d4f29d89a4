"""Daily low-price reports of many markets in one run.

Markets are rows of a small table.  All of them share one scan of the listings
and one set of quartiles per city and rental type; their fences differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefence.config import DEFAULT, MARKETS, REPORT_HEADERS_ZH, Market, RuleConfig
from pricefence.functions.urls import listing_url
from pricefence.operators import detect, enrich
from pricefence.operators.bands import (GROUP_CODE, GROUP_KIND, group_quartiles, min_width_gate, rename_band,
                                        stack_groupings, with_fences)
from pricefence.plans.jobs import URL_PREFIX, _out, _run
from pricefence.plans.rental import HIT_COLUMNS, PRICE, online_candidates, report_columns
from pricefence.sources import csv as csvio
from pricefence.sources.storage import materialize

SCOPE = ["hdic_city_id", "rent_type"]


def market_report_run(spark: SparkSession, tables_dir: str, markets: Sequence[Market] = MARKETS, date: str | None = None,
                      url_prefix: str = URL_PREFIX, key: str | bytes | None = None, output_dir: str | None = None,
                      rule: RuleConfig = DEFAULT) -> DataFrame:
    """The low-price report of each market, in one table; each market also gets a CSV file of its own.

    City, rental type, fence multiplier and minimum width come from the market,
    everything else from `rule`.  A market sees only its own bands.
    """
    run = _run(spark, tables_dir, date, rule.with_(city=None, rent_type=None, url_prefix=url_prefix), key, True)
    limit = run.cfg.broadcast_rows
    # One row per market, from a parameter.
    table = F.broadcast(spark.createDataFrame(
        [(i, m.city, m.rent_type, m.labels.city, m.labels.rental_type, float(m.k), float(m.min_width)) for i, m in enumerate(markets)],
        "market int, hdic_city_id string, rent_type string, city_label string, type_label string, k double, min_width double"))
    population = run.population.where(F.col("hdic_city_id").isin([m.city for m in markets])
                                      & F.col("rent_type").isin([m.rent_type for m in markets]))

    stacked = stack_groupings(population, ["pt", *SCOPE], {"brand": "app_source_brand", "area": "hdic_bizcircle_id"}, PRICE)
    quartiles = group_quartiles(stacked, [GROUP_KIND, "pt", *SCOPE, GROUP_CODE], PRICE, rule.quartiles, rule.approx_accuracy)
    fenced = with_fences(quartiles.join(table, SCOPE), F.col("k"))
    bands, n_bands = materialize(min_width_gate(fenced, F.col("min_width")).select(
        "market", "pt", GROUP_KIND, GROUP_CODE, "house_number", "low", "high"), "market_bands")

    rows = online_candidates(population, run.cfg).join(table.select("market", *SCOPE), SCOPE)
    for kind, name, code in (("brand", "brand", "app_source_brand"), ("area", "bizcircle", "hdic_bizcircle_id")):
        band = rename_band(bands.where(F.col(GROUP_KIND) == kind), name).withColumn(code, F.col(GROUP_CODE).cast(rows.schema[code].dataType))
        rows = detect.attach_band(rows, band, ["market", "pt", code], [
            f"house_number_{name}_beijing", f"low_price_{name}_beijing", f"high_price_{name}_beijing"], n_bands, limit, "inner")
    hits = detect.strong_hits_filter(detect.flag_outliers(rows, PRICE, ["brand", "bizcircle"]))
    # The fences already tell which hits are low, so only those are looked up.
    low = detect.low_price_hits(detect.fence_ratios(hits), rule.low_ratio)
    if rule.positive_fences_only:
        low = detect.positive_fences(low)
    low = low.withColumn("houseid_url", listing_url("house_code", url_prefix)).select("market", *HIT_COLUMNS, *detect.RATIO_COLUMNS)
    low, n_low = materialize(low, "market_hits")
    checked, n_checked = materialize(enrich.require_valid_unit(low, run.tables.rent_units, rule.usable_unit_state, n_low, limit),
                                     "market_unit_hits")
    enriched, _ = materialize(run.enrich(checked, n_checked), "market_enriched_hits")
    labelled = run.decrypted(enriched).join(table.select("market", "city_label", "type_label"), "market")
    report = report_columns(labelled, city="city_label", rental_type="type_label", keep=["market"])
    csvio.write_market_files(report, _out(spark, output_dir, "market_reports"), REPORT_HEADERS_ZH, run.snapshot_pts[0][:8],
                             [m.labels.file for m in markets])
    return report.drop("market")
