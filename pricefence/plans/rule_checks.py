"""Jobs that check the rule itself: steadier bands, repeated flats, a backtest of settings, complete snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricefence.functions.ratios import fence_ratio
from pricefence.operators import detect, enrich
from pricefence.operators.bands import GROUP_CODE, GROUP_KIND, group_quartiles, min_width_gate, stack_groupings, with_fences
from pricefence.operators.leave_out import quartiles_without
from pricefence.operators.pooling import pooled_counts
from pricefence.operators.quartiles import clean_value, quartiles_from_counts, value_counts
from pricefence.operators.repeats import find_repeats, same_unit
from pricefence.plans.jobs import _cfg, _run
from pricefence.plans.rental import PEERS, PRICE, RuleRun, attach_groups
from pricefence.sources.snapshot import Tables, snapshot_keys
from pricefence.sources.storage import materialize

def rolling_band_hits(spark: SparkSession, tables_dir: str, city: str | None = "110000", days: int = 3) -> DataFrame:
    """Strong hits of every snapshot under bands pooled over several days, next to the one-day result.

    A small group's band comes and goes with a few listings.  Pooled over days it
    holds still, with each listing counted once, at its latest price.
    """
    run = RuleRun(spark, Tables.load(spark, tables_dir), None, _cfg(city))
    cfg = run.cfg
    counts = pooled_counts(run.population, run.snapshot_pts, days, "house_code", ["hdic_city_id"], PEERS, PRICE)
    stats = with_fences(quartiles_from_counts(counts, ["pt", GROUP_KIND, "hdic_city_id", GROUP_CODE]), cfg.k)
    bands, n = materialize(min_width_gate(stats, cfg.min_width).select("pt", GROUP_KIND, "hdic_city_id", GROUP_CODE, "low", "high"),
                           "pooled_bands")
    by_day = F.coalesce(F.col("brand_outlier") & F.col("area_outlier"), F.lit(False)).alias("by_day")
    shown = ["pt", "house_code", "app_source_pkid", "app_source_brand", "hdic_bizcircle_id", PRICE]
    rows = attach_groups(run.flagged_candidates.select(*shown, "hdic_city_id", by_day), bands, n, cfg.broadcast_rows, ["low", "high"])
    both = detect.outside(F.col(PRICE), F.col("brand_low"), F.col("brand_high")) & detect.outside(
        F.col(PRICE), F.col("area_low"), F.col("area_high"))
    return (rows.withColumn("by_window", F.coalesce(both, F.lit(False))).where("by_window or by_day")
            .select(*shown, "brand_low", "brand_high", "area_low", "area_high", "by_window", "by_day"))


def independent_band_hits(spark: SparkSession, tables_dir: str, date: str | None = None, city: str | None = "110000") -> DataFrame:
    """Low prices judged by other merchants' listings only, next to the ordinary result.

    A merchant that posts many bait prices drags down the bands meant to expose
    them.  Here each listing meets the bands of its brand and business circle as
    they are without any listing of its merchant.
    """
    run = _run(spark, tables_dir, date, _cfg(city))
    cfg = run.cfg
    links = (run.tables.code_map.where("business_id is not null")
             .select("pt", F.col("c_rent_unit_code").alias("house_code"), "business_id").distinct())
    place = ["pt", "hdic_city_id"]
    population = run.population.where(clean_value(PRICE).isNotNull()).select(*place, "house_code", *PEERS.values(), PRICE)
    keys = [GROUP_KIND, *place, GROUP_CODE]

    def counts(rows: DataFrame, *member: str) -> DataFrame:
        stacked = stack_groupings(rows, [*place, *member], PEERS, PRICE).where(F.col(GROUP_CODE).isNotNull())
        return value_counts(stacked, [*keys, *member], PRICE)

    quartiles = quartiles_without(counts(population), counts(population.join(links, ["pt", "house_code"]), "business_id"), keys, "business_id")
    bands, n = materialize(min_width_gate(with_fences(quartiles, cfg.k), cfg.min_width).select(*keys, "business_id", "low", "high"),
                           "independent_bands")

    def is_low(*fences: tuple[str, str]) -> Column:
        low = F.lit(True)
        for lower, upper in fences:
            low &= detect.outside(F.col(PRICE), F.col(lower), F.col(upper)) & (fence_ratio(PRICE, lower) < cfg.low_ratio)
        return F.coalesce(low, F.lit(False))

    by_all = is_low(*((f"low_price_{kind}_beijing", f"high_price_{kind}_beijing") for kind in ("brand", "bizcircle")))
    shown = ["house_code", "business_id", *PEERS.values(), PRICE]
    rows = run.flagged_candidates.join(links, ["pt", "house_code"]).select(*shown, *place, by_all.alias("low_by_all"))
    rows = attach_groups(rows, bands, n, cfg.broadcast_rows, ["low", "high"], ["business_id"])
    return (rows.withColumn("low_by_others", is_low(("brand_low", "brand_high"), ("area_low", "area_high")))
            .where("low_by_all or low_by_others")
            .select(*shown, "brand_low", "brand_high", "area_low", "area_high", "low_by_all", "low_by_others", "pt"))


def _null_last(name: str, value: Column | None = None) -> list[Column]:
    value = F.col(name) if value is None else value
    return [value.isNull().alias(f"no_{name}"), value.alias(name)]


def repeated_flats(spark: SparkSession, tables_dir: str, date: str | None = None, city: str | None = "110000") -> DataFrame:
    """Listings that offer a flat already listed under another code, each with its original.

    Such repeats inflate peer counts and pull price bands towards one flat.
    """
    run = _run(spark, tables_dir, date, _cfg(city))
    listed = _null_last("listed_at", F.translate("app_plat_ctime", "/", "-"))
    first = F.min(F.struct(*listed, *_null_last("hdic_resblock_id"), *_null_last("app_source_pkid"), *_null_last("app_source_brand"),
                           *_null_last("rent_area", clean_value("rent_area")), *_null_last(PRICE, clean_value(PRICE)))).alias("row")
    flats = run.population.where("house_code <> ''").groupBy("pt", "house_code").agg(first)
    flats = flats.select("house_code", "row.listed_at", F.nullif("row.app_source_pkid", F.lit("")).alias("unit"),
                         F.col("row.hdic_resblock_id").alias("block"), F.col("row.app_source_brand").alias("brand"),
                         F.col("row.rent_area").alias("area"), F.col(f"row.{PRICE}").alias("price"))
    return find_repeats(flats, run.cfg.broadcast_rows).select(
        "flat.house_code", F.col("original.house_code").alias("original_code"), same_unit("flat", "original").alias("same_unit"),
        F.col("flat.price").alias("price"), F.col("original.price").alias("original_price"), F.lit(run.pts[0]).alias("pt"))


def rule_backtest(spark: SparkSession, tables_dir: str, city: str | None = "110000", ks: Sequence[float] = (0.5, 1.0, 1.5),
                  widths: Sequence[float] = (0.0, 300.0, 600.0), ratios: Sequence[float] = (0.8, 1.0)) -> DataFrame:
    """How often listings that each setting of the rule reports are withdrawn or repriced upwards by the next snapshot.

    All settings share one set of quartiles and are counted in one pass.  `lift`
    compares reported listings with those left alone.
    """
    tables = Tables.load(spark, tables_dir)
    pts = snapshot_keys(tables.listings)
    run = RuleRun(spark, tables, [pt[:8] for pt in pts[:-1]], _cfg(city))
    cfg = run.cfg
    stacked = stack_groupings(run.population, ["pt", "hdic_city_id"], PEERS, PRICE)
    groups, n = materialize(group_quartiles(stacked, [GROUP_KIND, "pt", "hdic_city_id", GROUP_CODE], PRICE), "backtest_quartiles")

    # One small row per snapshot.
    links = F.broadcast(spark.createDataFrame(list(zip(pts, pts[1:])), "pt string, next_pt string"))
    later = (tables.listings.where((F.col("house_status") == cfg.online_status) & (F.col("house_code") != ""))
             .groupBy(F.col("pt").alias("next_pt"), "house_code").agg(F.min(clean_value(PRICE)).alias("next_price"), F.lit(True).alias("online")))
    later = later.join(links, "next_pt").drop("next_pt")
    price = clean_value(PRICE)
    cases = run.candidates.where("house_code <> ''").select("pt", "house_code", "hdic_city_id", *PEERS.values(), PRICE)
    cases = cases.join(later, ["pt", "house_code"], "left").withColumn(
        "corrected", F.col("online").isNull() | F.coalesce(F.col("next_price") > price, F.lit(False)))
    cases = attach_groups(cases, groups, n, cfg.broadcast_rows, ["q1", "q3"])

    def low_outside(kind: str, k: float, width: float, ratio: float) -> Column:
        q1, q3 = F.col(f"{kind}_q1"), F.col(f"{kind}_q3")
        low, high = q1 - F.lit(k) * (q3 - q1), q3 + F.lit(k) * (q3 - q1)
        return (F.lit(1 + 2 * k) * (q3 - q1) > width) & detect.outside(price, low, high) & (fence_ratio(price, low) < ratio)

    settings = [(float(k), float(w), float(r)) for k in ks for w in widths for r in ratios]
    counts = []
    for k, width, ratio in settings:
        reported = F.coalesce(low_outside("brand", k, width, ratio) & low_outside("area", k, width, ratio), F.lit(False))
        counts.append(F.struct(F.lit(k).alias("k"), F.lit(width).alias("min_width"), F.lit(ratio).alias("max_ratio"),
                               F.count_if(reported).alias("reported"), F.count_if(reported & F.col("corrected")).alias("reported_corrected"),
                               F.count_if(~reported).alias("others"), F.count_if(~reported & F.col("corrected")).alias("others_corrected")))
    share = lambda kind: F.try_divide(F.col(f"{kind}_corrected"), F.col(kind))
    return cases.agg(F.array(*counts).alias("settings")).select(F.inline("settings")).withColumn(
        "lift", F.try_divide(share("reported"), share("others")))


def snapshot_readiness(spark: SparkSession, tables_dir: str, city: str | None = "110000", floor: float = 0.9,
                       days: int = 7) -> DataFrame:
    """Whether each table of a snapshot is complete enough to report from.

    A half-loaded lookup silently drops report rows, or blanks their merchant,
    brand and contact.  Rows and matched candidates are held against the best of
    the `days` snapshots before.
    """
    tables = Tables.load(spark, tables_dir)
    run = RuleRun(spark, tables, None, _cfg(city))
    cfg = run.cfg
    names = ["listings", "rent_units", "code_map", "businesses", "brands", "contacts"]
    sizes = [getattr(tables, name).groupBy("pt").agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(name)) for name in names]
    stored = sizes[0]
    for more in sizes[1:]:
        stored = stored.unionByName(more)
    # One row per snapshot and table.
    stored, _ = materialize(stored, "table_sizes")
    frame = stored.select("pt").distinct().select("pt", F.explode(F.array(*map(F.lit, names))).alias("table_name"))

    # Candidates shrink to one row per key before they meet the lookups.
    key_of = {"rent_units": "app_source_pkid", "code_map": "house_code", "businesses": "house_code", "brands": "app_source_brand",
              "contacts": "house_code"}
    keys = F.inline(F.array(F.struct(F.lit("listings").alias("table_name"), F.lit(None).cast("string").alias("key")), *(
        F.struct(F.lit(name).alias("table_name"), F.col(key).alias("key")) for name, key in key_of.items())))
    wanted = run.candidates.select("pt", keys).groupBy("pt", "table_name", "key").agg(F.count(F.lit(1)).alias("n"))
    linked = tables.code_map.select("pt", F.col("c_rent_unit_code").alias("key"), F.col("business_id").alias("id"))
    lookups = {
        "rent_units": enrich.valid_units(tables.rent_units, cfg.usable_unit_state).select("pt", F.col("rent_unit_code").alias("key")),
        "code_map": linked.select("pt", "key"),
        "businesses": linked.join(tables.businesses.select("pt", "id").distinct(), ["pt", "id"], "left_semi").select("pt", "key"),
        "brands": tables.brands.select("pt", F.col("code").alias("key")),
        "contacts": enrich.eligible_contacts(tables.contacts, cfg).select("pt", F.col("house_code").alias("key")),
    }
    present = None
    for name, lookup in lookups.items():
        lookup = lookup.select("pt", F.lit(name).alias("table_name"), "key")
        present = lookup if present is None else present.unionByName(lookup)
    present = present.where("key is not null").distinct().withColumn("found", F.lit(True))
    found = F.col("found") | (F.col("table_name") == "listings")
    matched = wanted.join(present, ["pt", "table_name", "key"], "left").groupBy("pt", "table_name").agg(
        F.sum("n").alias("candidates"), F.sum(F.when(found, F.col("n")).otherwise(0)).alias("matched"))

    out = frame.join(stored, ["pt", "table_name"], "left").join(matched, ["pt", "table_name"], "left").fillna(0)
    out = out.withColumn("matched_share", F.try_divide("matched", "candidates"))
    before = Window.partitionBy("table_name").orderBy("pt").rowsBetween(-days, -1)
    holds = lambda c: F.coalesce(F.col(c) >= floor * F.max(c).over(before), F.lit(True))
    ready = (F.col("row_count") > 0) & (F.col("candidates") > 0) & holds("row_count") & holds("matched_share")
    return out.select("pt", "table_name", "row_count", "candidates", "matched", "matched_share", ready.alias("ready"))
