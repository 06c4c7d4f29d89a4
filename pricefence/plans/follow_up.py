"""Jobs that help to judge reported listings: comparables, expected rents, outcomes and price history."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricefence.config import RuleConfig
from pricefence.operators import detect, enrich, history
from pricefence.operators.bands import GROUP_CODE, GROUP_KIND, grouped_bands
from pricefence.operators.effects import fit_group_effects
from pricefence.operators.joins import join_small
from pricefence.operators.nearest import nearest_peers
from pricefence.operators.periods import PERIODS, listing_states, merge_periods
from pricefence.operators.quartiles import clean_value
from pricefence.plans.jobs import _cfg, _out, _run
from pricefence.plans.rental import PRICE, RuleRun
from pricefence.sources import storage
from pricefence.sources.snapshot import Tables, snapshot_key, snapshot_keys
from pricefence.sources.storage import materialize


def _low_hits(run: RuleRun) -> DataFrame:
    """Unit-checked hits below both lower fences."""
    return detect.low_price_hits(detect.fence_ratios(run.unit_checked_hits), run.cfg.low_ratio)


def _has_code(df: DataFrame) -> DataFrame:
    return df.where("house_code <> ''")


def hit_comparables(spark: SparkSession, tables_dir: str, date: str | None = None, city: str | None = "110000",
                    n: int = 5) -> DataFrame:
    """For each low-price hit, the n most similar normally priced listings of its business circle.

    Those of the hit's own block come first, then the nearest in floor area.
    They show a reviewer what the market asks for the like of it.
    """
    run = _run(spark, tables_dir, date, _cfg(city))
    circle = ["pt", "hdic_city_id", "hdic_bizcircle_id"]
    shown = ["house_code", "hdic_resblock_id", clean_value("rent_area").alias("rent_area"), PRICE]
    hits, n_hits = materialize(_has_code(_low_hits(run)).select(*circle, *shown).distinct(), "low_hits")
    normal = _has_code(run.flagged_candidates.where(~F.col("area_outlier"))).select(*circle, *shown)
    normal = join_small(normal, hits.select(*circle).distinct(), n_hits, run.cfg.broadcast_rows, circle, "left_semi")

    # Each listing stands in its whole circle and, apart, in its block.  Blocks that a repeated row
    # names besides the hit's own are kept as least and greatest.
    block = F.col("hdic_resblock_id")
    levels = F.inline(F.filter(F.array(F.struct(F.lit(0).alias("level"), F.lit(0).cast("long").alias("block")),
                                       F.struct(F.lit(1).alias("level"), block.alias("block"))), lambda s: s["block"].isNotNull()))
    peers = (normal.select(*circle, *shown[:2], "rent_area", PRICE, levels)
             .groupBy(*circle, "level", "block", "house_code", "rent_area", PRICE)
             .agg(F.min(block).alias("least"), F.max(block).alias("greatest"), F.max(block.isNull()).alias("none")))
    # The circle is asked for twice as many, since fewer than n of them can be in the block.
    near = nearest_peers(hits.select("*", levels), peers, [*circle, "level", "block"], "rent_area", "house_code",
                         ["house_code", PRICE], 2 * n)
    elsewhere = F.col("peer_none") | block.isNull() | (F.col("peer_least") != block) | (F.col("peer_greatest") != block)
    near = near.where((F.col("level") == 1) | elsewhere).withColumn("same_block", F.col("level") == 1)
    order = Window.partitionBy(*circle, "house_code", "hdic_resblock_id", "rent_area", PRICE).orderBy(
        F.desc("same_block"), F.abs(F.col("rent_area") - F.col("peer_rent_area")).asc_nulls_last(), "peer_house_code",
        F.asc_nulls_last(f"peer_{PRICE}"), F.asc_nulls_last("peer_rent_area"))
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select(
        "house_code", "hdic_bizcircle_id", "hdic_resblock_id", "rent_area", PRICE, "rank",
        F.col("peer_house_code").alias("comparable_code"), F.col(f"peer_{PRICE}").alias("comparable_price"),
        F.col("peer_rent_area").alias("comparable_area"), "same_block")


def expected_rents(spark: SparkSession, tables_dir: str, date: str | None = None, city: str | None = "110000") -> DataFrame:
    """The rent that each online listing's area, brand and business circle suggest, and its price relative to that.

    Learned from the peer population's rows within their bands.  It finds prices
    that are odd for the size of a flat although they lie within wide bands.
    """
    run = _run(spark, tables_dir, date, _cfg(city))
    usable = lambda c: F.when((F.col(c) > 0) & (F.col(c) < float("inf")), F.col(c))
    within = lambda flag: ~F.coalesce(flag, F.lit(False))
    normal = run.attach_bands(run.population, "left").where(within(F.col("brand_outlier")) & within(F.col("area_outlier")))
    training = (normal.select(F.log(usable("rent_area")).alias("x"), F.log(usable(PRICE)).alias("y"), "app_source_brand", "hdic_bizcircle_id")
                .where("x is not null and y is not null"))
    fit = fit_group_effects(training, "x", "y", "app_source_brand", "hdic_bizcircle_id")
    shown = ["house_code", "app_source_pkid", "app_source_brand", "hdic_bizcircle_id", "rent_area", PRICE]
    rows = run.candidates.select(*shown, "pt")
    if fit is None:
        expected = F.lit(None).cast("double")
    else:
        # One row per brand and per circle, held in memory before.
        for key, effects in (("app_source_brand", fit.a_effects), ("hdic_bizcircle_id", fit.b_effects)):
            rows = rows.join(F.broadcast(effects.select(F.col("code").alias(key), F.col("effect").alias(f"{key}_effect"))), key, "left")
        effect = lambda key: F.coalesce(f"{key}_effect", F.lit(0.0))
        expected = F.exp(F.lit(fit.constant) + F.lit(fit.slope) * F.log(usable("rent_area"))
                         + effect("app_source_brand") + effect("hdic_bizcircle_id"))
    return (rows.withColumn("expected_price", expected)
            .select(*shown, "expected_price", F.try_divide(clean_value(PRICE), F.col("expected_price")).alias("price_ratio"), "pt"))


# The peers of a listing, closest first, and the column that names each group.
LEVELS = {"block": "hdic_resblock_id", "area": "hdic_bizcircle_id", "district": "hdic_district_id", "city": "hdic_city_id"}


def local_band_check(spark: SparkSession, tables_dir: str, date: str | None = None, city: str | None = "110000",
                     least_prices: int = 30) -> DataFrame:
    """Every online listing judged by the narrowest group around it that has a band and enough prices.

    The bands of all levels come from one scan.  A listing whose block has few
    prices is judged by its business circle, district or city.
    """
    run = _run(spark, tables_dir, date, _cfg(city))
    cfg = run.cfg
    bands = grouped_bands(run.population, ["pt"], LEVELS, PRICE, cfg.k, cfg.min_width, cfg.quartiles, cfg.approx_accuracy)
    usable = bands.where((F.col("price_count") >= least_prices) & F.col(GROUP_CODE).isNotNull())
    usable, n = materialize(usable.select("pt", GROUP_KIND, GROUP_CODE, "price_count", "low", "high"), "local_bands")
    rows = run.candidates.select("house_code", "app_source_pkid", PRICE, "pt", *LEVELS.values())
    for level, column in LEVELS.items():
        band = usable.where(F.col(GROUP_KIND) == level).select("pt", F.col(GROUP_CODE).cast(rows.schema[column].dataType).alias(column), F.struct(
            F.col(GROUP_KIND).alias("level"), F.col(GROUP_CODE), "price_count", "low", "high").alias(level))
        rows = join_small(rows, band, n, cfg.broadcast_rows, ["pt", column], "left")
    price = clean_value(PRICE)
    rows = rows.withColumn("band", F.coalesce(*LEVELS)).select("house_code", "app_source_pkid", PRICE, "band.*", "pt")
    side = F.when(price.isNotNull() & F.col("level").isNotNull(), F.coalesce(detect.side_label(price, F.col("low"), F.col("high")), F.lit("normal")))
    return rows.select("house_code", "app_source_pkid", PRICE, "level", GROUP_CODE, "price_count", "low", "high", side.alias("side"), "pt")


def hit_outcomes(spark: SparkSession, tables_dir: str, city: str | None = "110000") -> DataFrame:
    """What became of each reported low-price listing by the next snapshot.

    Only the reported codes are read from the next snapshot.
    """
    tables = Tables.load(spark, tables_dir)
    run = RuleRun(spark, tables, None, _cfg(city))
    cfg: RuleConfig = run.cfg
    hits, _ = materialize(history.day_hits(_low_hits(run)), "day_hits")
    links = history.previous_snapshot(tables.listings).select(F.col("prev_pt").alias("pt"), F.col("pt").alias("next_pt"))
    again = hits.select(F.col("pt").alias("next_pt"), "house_code", F.lit(True).alias("again"))
    reported, n = materialize(hits.join(links, "pt").join(again, ["next_pt", "house_code"], "left"), "reported")

    wanted = reported.select(F.col("next_pt").alias("pt"), "house_code")
    rows = join_small(tables.listings.select("pt", "house_code", "house_status", "app_source_pkid", PRICE), wanted, n,
                      cfg.broadcast_rows, ["pt", "house_code"], "left_semi")
    rows, n_rows = materialize(rows.withColumn("online", F.coalesce(F.col("house_status") == cfg.online_status, F.lit(False))), "next_rows")
    units = enrich.reduce_lookup(enrich.valid_units(tables.rent_units, cfg.usable_unit_state), "rent_unit_code", rows,
                                 "app_source_pkid", n_rows, cfg.broadcast_rows)
    units = units.distinct().select("pt", F.col("rent_unit_code").alias("app_source_pkid"), F.lit(True).alias("usable"))
    later = rows.join(units, ["pt", "app_source_pkid"], "left").groupBy(F.col("pt").alias("next_pt"), "house_code").agg(
        F.max("online").alias("online"), F.min(F.when(F.col("online"), clean_value(PRICE))).alias("next_price"),
        F.max(F.col("online") & F.coalesce("usable", F.lit(False))).alias("has_unit"))
    outcome = (F.when(F.col("online").isNull(), "removed").when(~F.col("online"), "offline")
               .when(F.col("again"), "still_reported").when(F.col("next_price") > F.col("min_price"), "repriced")
               .when(~F.col("has_unit"), "unit_lost").otherwise("other"))
    return reported.join(later, ["next_pt", "house_code"], "left").select(
        "pt", "next_pt", "house_code", F.col("min_price").alias("price"), "next_price", outcome.alias("outcome"))


def _newest_version(spark: SparkSession, root: str) -> tuple[str | None, int]:
    """Folder and number of the newest complete version of a history table."""
    names = [name for name in storage.list_names(spark, root) if name.startswith("version=")
             and storage.path_exists(spark, f"{root}/{name}/periods/_SUCCESS")]
    if not names:
        return None, 0
    return f"{root}/{max(names)}", int(max(names)[len("version="):].split("-")[0])


def update_price_history(spark: SparkSession, listings: DataFrame, root: str, dates: list[str] | None = None) -> DataFrame:
    """Merges snapshots of `listings` into the history table at `root` and returns it.

    `dates` (yyyyMMdd) defaults to the snapshots that the table lacks; one that it
    has is replaced.  Each merge writes a new version beside the old ones, which
    stay as they are, so a merge cut short changes nothing.
    """
    current, number = _newest_version(spark, root)
    known = [r["pt"] for r in spark.read.parquet(f"{current}/snapshots").collect()] if current else []
    fresh = [snapshot_key(d) for d in dates] if dates is not None else [pt for pt in snapshot_keys(listings) if pt not in known]
    periods = spark.read.schema(PERIODS).parquet(f"{current}/periods") if current else spark.createDataFrame([], PERIODS)
    if not fresh:
        return periods
    states = listing_states(listings.where(F.col("pt").isin(fresh)), RuleConfig().online_status)
    new = f"{root}/version={number + 1:08d}-{uuid.uuid4().hex}"
    spark.createDataFrame([(pt,) for pt in sorted({*known, *fresh})], "pt string").write.parquet(f"{new}/snapshots")
    # The success marker of the periods completes the version.
    merge_periods(periods, known, states, fresh).write.parquet(f"{new}/periods")
    return spark.read.schema(PERIODS).parquet(f"{new}/periods")


def listing_price_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Price and status history of every listing, one row per unchanged period."""
    return update_price_history(spark, Tables.load(spark, tables_dir).listings,
                                f"{_out(spark, output_dir, 'price_history')}/listing_periods")
