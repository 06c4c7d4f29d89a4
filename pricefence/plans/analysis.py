"""Companion analyses of the rule: tuning sweep, per-group funnels, coverage, follow-up counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


from pricefence.operators import detect
from pricefence.operators.joins import join_null_safe, join_small
from pricefence.operators.bands import GROUP_CODE, GROUP_KIND, group_quartiles, stack_groupings
from pricefence.sources.storage import materialize
from pricefence.plans.rental import AREA_KEYS, BRAND_KEYS, PRICE, RuleRun


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def _stack(agg_row: DataFrame, pairs: Sequence[tuple[float, float]], prefix: str, name: str) -> DataFrame:
    """Turns one row of per-pair counts `<prefix><i>` into rows (k, min_width, name)."""
    parts = ", ".join(f"{float(k)}D, {float(w)}D, `{prefix}{i}`" for i, (k, w) in enumerate(pairs))
    return agg_row.selectExpr(f"stack({len(pairs)}, {parts}) as (k, min_width, {name})")


def band_parameter_sweep(run: RuleRun, ks: Sequence[float] = (0.5, 1.0, 1.5),
                         widths: Sequence[float] = (0.0, 300.0, 600.0)) -> DataFrame:
    """Band and strong-hit counts for every (k, min_width) pair, from one set of quartiles.

    Quartiles do not depend on k or the gate, so they are computed once per
    group; every pair is then a conditional count in the same aggregation.
    """
    cfg = run.cfg
    pairs = [(float(k), float(w)) for k in ks for w in widths]
    stacked = stack_groupings(run.population, ["pt", "hdic_city_id"],
                              {"brand": "app_source_brand", "area": "hdic_bizcircle_id"}, PRICE)
    qs, q_rows = materialize(group_quartiles(stacked, [GROUP_KIND, "pt", "hdic_city_id", GROUP_CODE], PRICE,
                                        cfg.quartiles, cfg.approx_accuracy), "sweep_quartiles")
    bq = qs.where(F.col(GROUP_KIND) == "brand").select(
        "pt", "hdic_city_id", F.col(GROUP_CODE).alias("app_source_brand"), "q1", "q3")
    aq = qs.where(F.col(GROUP_KIND) == "area").select(
        "pt", "hdic_city_id", F.col(GROUP_CODE).cast("long").alias("hdic_bizcircle_id"), "q1", "q3")

    def gate(q1: Column, q3: Column, k: float, w: float) -> Column:
        return F.lit(1.0 + 2.0 * k) * (q3 - q1) > F.lit(w)

    def band_counts(q: DataFrame, name: str) -> DataFrame:
        row = q.agg(*[_count_if(gate(F.col("q1"), F.col("q3"), k, w)).alias(f"c{i}")
                      for i, (k, w) in enumerate(pairs)])
        return _stack(row, pairs, "c", name)

    b = bq.where(F.col("q1").isNotNull()).select(*BRAND_KEYS, F.col("q1").alias("bq1"), F.col("q3").alias("bq3"))
    a = aq.where(F.col("q1").isNotNull()).select(*AREA_KEYS, F.col("q1").alias("aq1"), F.col("q3").alias("aq3"))
    cand = run.candidates.select(*BRAND_KEYS, "hdic_bizcircle_id", PRICE)
    # one row per group and snapshot, counted when stored: broadcast within the limit
    limit = cfg.broadcast_rows
    joined = join_small(join_small(cand, b, q_rows, limit, BRAND_KEYS, "inner"), a, q_rows, limit, AREA_KEYS, "inner")
    p = F.col(PRICE)

    def hit(k: float, w: float) -> Column:
        b_iqr, a_iqr = F.col("bq3") - F.col("bq1"), F.col("aq3") - F.col("aq1")
        return (gate(F.col("bq1"), F.col("bq3"), k, w) & gate(F.col("aq1"), F.col("aq3"), k, w)
                & detect.outside(p, F.col("bq1") - F.lit(k) * b_iqr, F.col("bq3") + F.lit(k) * b_iqr)
                & detect.outside(p, F.col("aq1") - F.lit(k) * a_iqr, F.col("aq3") + F.lit(k) * a_iqr))

    hits = _stack(joined.agg(*[_count_if(hit(k, w)).alias(f"h{i}") for i, (k, w) in enumerate(pairs)]),
                  pairs, "h", "strong_hit_rows")
    out = band_counts(bq, "brand_bands").join(band_counts(aq, "area_bands"), ["k", "min_width"]) \
        .join(hits, ["k", "min_width"])
    return out.select("k", "min_width", "brand_bands", "area_bands", "strong_hit_rows")


def hit_funnel(run: RuleRun, keys: Sequence[str]) -> DataFrame:
    """Per group: population, candidate, strong-hit, enriched and low-report row counts.

    Each stage contributes narrow tagged rows to one union, and one partial
    aggregation counts them, so no stage is joined to another.
    """
    keys = list(keys)
    online = F.col("house_status") == F.lit(run.cfg.online_status)
    # population rows carry their candidate flag, so listings are scanned once
    tagged = run.population.select(*keys, F.when(online, F.lit("candidate")).otherwise(F.lit("population"))
                                   .alias("_stage"))
    for df, name in ((run.stored_hits, "strong_hit_rows"), (run.enriched_strong_hits, "enriched_rows"),
                     (run.low_hits, "low_report_rows")):
        tagged = tagged.unionByName(df.select(*keys, F.lit(name).alias("_stage")))
    s = F.col("_stage")
    return tagged.groupBy(*keys).agg(
        _count_if(s.isin("population", "candidate")).alias("population_rows"),
        _count_if(s == "candidate").alias("candidate_rows"),
        *[_count_if(s == name).alias(name) for name in ("strong_hit_rows", "enriched_rows", "low_report_rows")])


def band_coverage(run: RuleRun) -> DataFrame:
    """One row: candidates, with each band, with both, strong hits and unit-checked hits."""
    flags = run.outlier_flags.select(
        F.lit("cand").alias("_stage"),
        F.col("low_price_brand_beijing").isNotNull().alias("_b"),
        F.col("low_price_bizcircle_beijing").isNotNull().alias("_a"))
    hits = run.stored_hits.select(F.lit("hit").alias("_stage"), F.lit(False).alias("_b"), F.lit(False).alias("_a"))
    units = run.unit_checked_hits.select(F.lit("unit").alias("_stage"), F.lit(False).alias("_b"),
                                         F.lit(False).alias("_a"))
    s, b, a = F.col("_stage"), F.col("_b"), F.col("_a")
    return flags.unionByName(hits).unionByName(units).agg(
        _count_if(s == "cand").alias("candidate_rows"),
        _count_if((s == "cand") & b).alias("with_brand_band"),
        _count_if((s == "cand") & a).alias("with_area_band"),
        _count_if((s == "cand") & a & b).alias("with_both_bands"),
        _count_if(s == "hit").alias("strong_hit_rows"),
        _count_if(s == "unit").alias("unit_checked_rows"),
    )


def low_hits_by(run: RuleRun, keys: Sequence[str], with_severe: bool) -> DataFrame:
    """Low-report rows per group, distinct non-empty listing codes, and severe rows."""
    low = run.low_hits
    code = F.when(F.col("house_code") != "", F.col("house_code"))
    aggs = [F.count(F.lit(1)).alias("report_rows"), F.count_distinct(code).alias("listings")]
    if with_severe:
        aggs.append(_count_if(detect.below_ratio(run.cfg.severe_ratio)).alias("severe_rows"))
    return low.groupBy(*keys).agg(*aggs)


def unit_integrity(run: RuleRun) -> DataFrame:
    """Candidate (code, pkid) pairs whose usable unit is missing or doubled."""
    cand = run.candidates.groupBy("pt", "house_code", "app_source_pkid").agg(
        F.count(F.lit(1)).alias("candidate_rows"))
    units = (run.tables.rent_units.where(F.col("rent_unit_code").isNotNull())
             .groupBy(F.col("pt").alias("_upt"), F.col("rent_unit_code").alias("_code"))
             .agg(_count_if(F.col("state") == F.lit(run.cfg.usable_unit_state)).alias("valid_units"),
                  F.count(F.lit(1)).alias("all_units")))
    j = cand.join(units, (F.col("pt") == F.col("_upt")) & (F.col("app_source_pkid") == F.col("_code")), "left")
    out = j.select("house_code", "app_source_pkid", "candidate_rows",
                   F.coalesce("valid_units", F.lit(0)).cast("long").alias("valid_units"),
                   F.coalesce("all_units", F.lit(0)).cast("long").alias("all_units"), "pt")
    return out.where(F.col("valid_units") != 1)




def merchant_low_share(run: RuleRun) -> DataFrame:
    """Per merchant: online candidate listings, low-price listings among them, and their share.

    Listings without a merchant form one group.  Candidates reach their merchant through the listing-to-merchant map (a
    shuffle join of two large tables); distinct codes per merchant are
    counted with partial aggregation, so one large merchant is never one task's
    whole input.
    """
    code = F.when(F.col("house_code") != "", F.col("house_code"))
    cmap = run.tables.code_map.select(F.col("pt").alias("_mpt"), F.col("c_rent_unit_code").alias("_code"),
                                      "business_id")
    cands = run.candidates.select("pt", "house_code").join(
        cmap, (F.col("pt") == F.col("_mpt")) & (F.col("house_code") == F.col("_code")), "left")
    per_merchant = cands.groupBy("business_id").agg(F.count_distinct(code).alias("candidate_listings"))
    low = run.low_hits.groupBy("business_id").agg(F.count_distinct(code).alias("low_listings"))
    out = join_null_safe(per_merchant, low, ["business_id"], "left").select(
        "business_id", "candidate_listings", F.coalesce(F.col("low_listings"), F.lit(0)).alias("low_listings"))
    return out.withColumn("low_share", F.try_divide(F.col("low_listings").cast("double"),
                                                    F.col("candidate_listings").cast("double")))


def bait_price_listings(run: RuleRun, lowest: float = 100.0, highest: float = 890.0) -> DataFrame:
    """Candidates at bait or placeholder prices with their merchant, whether or not they are hits.

    Each is paired with all its rows of the listing-to-merchant map; one without
    any stays.  `merchant_listings` counts the merchant's codes among these
    rows; listings without a merchant form one group.
    """
    price = F.col("rent_price_listing")
    kind = (F.when(F.isnan(price), None).when(price < 0, "negative").when(price == 0, "zero").when(price == 1, "one")
            .when(price.between(lowest, highest), "bait"))
    cmap = run.tables.code_map.select("pt", F.col("c_rent_unit_code").alias("house_code"), "business_id")
    rows = (run.candidates.select("pt", "house_code", "app_source_pkid", "rent_price_listing", kind.alias("price_kind"))
            .where("price_kind is not null").join(cmap, ["pt", "house_code"], "left"))
    code = F.when(F.col("house_code") != "", F.col("house_code"))
    sizes = rows.groupBy("business_id").agg(F.count_distinct(code).alias("merchant_listings"))
    return join_null_safe(rows, sizes, ["business_id"]).select(
        "business_id", "house_code", "app_source_pkid", "rent_price_listing", "price_kind", "merchant_listings", "pt")


def band_width_profile(run: RuleRun) -> DataFrame:
    """Per snapshot and grouping: groups, groups with prices, banded groups, candidates and banded candidates."""
    from pricefence.operators.quartiles import X, quartiles_from_counts, value_counts

    cfg = run.cfg
    keys = [GROUP_KIND, "pt", "hdic_city_id", GROUP_CODE]
    stacked = stack_groupings(run.population, ["pt", "hdic_city_id"],
                              {"brand": "app_source_brand", "area": "hdic_bizcircle_id"}, PRICE)
    counts = value_counts(stacked, keys, PRICE)
    groups = counts.groupBy(*keys).agg(F.max(F.col(X).isNotNull()).alias("_priced"))
    qs = quartiles_from_counts(counts, keys).select(
        *keys, (F.lit(1.0 + 2.0 * cfg.k) * (F.col("q3") - F.col("q1")) > F.lit(cfg.min_width)).alias("_banded"))
    g = join_null_safe(groups, qs, keys, "left").groupBy("pt", GROUP_KIND).agg(
        F.count(F.lit(1)).alias("peer_groups"), _count_if(F.col("_priced")).alias("priced_groups"),
        _count_if(F.coalesce(F.col("_banded"), F.lit(False))).alias("banded_groups"))
    flags = run.outlier_flags
    c = flags.select("pt", F.explode(F.array(
        F.struct(F.lit("brand").alias(GROUP_KIND), F.col("low_price_brand_beijing").isNotNull().alias("_has")),
        F.struct(F.lit("area").alias(GROUP_KIND), F.col("low_price_bizcircle_beijing").isNotNull().alias("_has")),
    )).alias("_c")).groupBy("pt", F.col(f"_c.{GROUP_KIND}").alias(GROUP_KIND)).agg(
        F.count(F.lit(1)).alias("candidate_rows"), _count_if(F.col("_c._has")).alias("banded_candidate_rows"))
    out = g.join(c, ["pt", GROUP_KIND], "left")
    return out.select("pt", F.col(GROUP_KIND).alias("band_kind"), "peer_groups", "priced_groups", "banded_groups",
                      F.coalesce("candidate_rows", F.lit(0)).cast("long").alias("candidate_rows"),
                      F.coalesce("banded_candidate_rows", F.lit(0)).cast("long").alias("banded_candidate_rows"))


def price_change_hits(run: RuleRun, all_listings: DataFrame) -> DataFrame:
    """Codes newly in the low report of a snapshot whose listing was dearer on the snapshot before.

    The previous snapshot's listings are reduced map-side to the low-hit
    codes (a broadcast of the counted hit codes) before they are joined.
    """
    from pricefence.operators.enrich import reduce_lookup
    from pricefence.operators.history import previous_snapshot
    from pricefence.operators.quartiles import clean_value

    low, low_rows = materialize(
        run.low_hits.where(F.col("house_code").isNotNull() & (F.col("house_code") != ""))
        .groupBy("pt", "house_code").agg(F.min(PRICE).alias("price")), "low_codes")
    links = previous_snapshot(all_listings.select("pt"))
    cur = low.join(links, "pt", "inner")
    prev_low = low.select(F.col("pt").alias("prev_pt"), "house_code", F.lit(True).alias("_was_low"))
    shifted = cur.select(F.col("prev_pt").alias("pt"), "house_code")
    prev_rows = reduce_lookup(all_listings, "house_code", shifted, "house_code", low_rows,
                              run.cfg.broadcast_rows)
    prev_price = prev_rows.groupBy(F.col("pt").alias("prev_pt"), "house_code").agg(
        F.min(clean_value(PRICE)).alias("prev_price"))
    out = (cur.join(prev_price, ["prev_pt", "house_code"], "inner")
           .join(prev_low, ["prev_pt", "house_code"], "left")
           .where((F.col("prev_price") > F.col("price")) & F.col("_was_low").isNull()))
    return out.select("pt", "prev_pt", "house_code", "price", "prev_price")
