"""Operators over several snapshots: previous-snapshot links, band long form, hit changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricefence.operators.joins import join_null_safe


def previous_snapshot(pts: DataFrame) -> DataFrame:
    """(pt, prev_pt) for every snapshot but the first, from a frame with a `pt` column.

    The window runs over the distinct snapshots only (one row per day); joins
    with it are left to adaptive execution, which broadcasts it at run time
    once its real size is known.
    """
    days = pts.select("pt").distinct()
    return (days.withColumn("prev_pt", F.lag("pt").over(Window.orderBy("pt")))
            .where(F.col("prev_pt").isNotNull()))


def stack_bands(brand: DataFrame, area: DataFrame) -> DataFrame:
    """Brand and area bands in one long table keyed by (pt, band_kind, city, group_code)."""
    b = brand.select("pt", F.lit("brand").alias("band_kind"), "hdic_city_id",
                     F.col("app_source_brand").alias("group_code"),
                     F.col("house_number_brand_beijing").alias("house_number"), "q1", "q3",
                     F.col("low_price_brand_beijing").alias("low"),
                     F.col("high_price_brand_beijing").alias("high"))
    a = area.select("pt", F.lit("area").alias("band_kind"), "hdic_city_id",
                    F.col("hdic_bizcircle_id").cast("string").alias("group_code"),
                    F.col("house_number_bizcircle_beijing").alias("house_number"), "q1", "q3",
                    F.col("low_price_bizcircle_beijing").alias("low"),
                    F.col("high_price_bizcircle_beijing").alias("high"))
    return b.unionByName(a)


def band_drift(history: DataFrame) -> DataFrame:
    """Fence moves of groups banded on a snapshot and on the one before it."""
    links = previous_snapshot(history)
    cur = history.join(links, "pt", "inner")
    prev = history.select(F.col("pt").alias("prev_pt"), "band_kind", "hdic_city_id", "group_code",
                          F.col("low").alias("prev_low"), F.col("high").alias("prev_high"))
    j = join_null_safe(cur, prev, ["prev_pt", "band_kind", "hdic_city_id", "group_code"], "inner")
    return j.select("pt", "prev_pt", "band_kind", "hdic_city_id", "group_code", "low", "prev_low",
                    "high", "prev_high", (F.col("low") - F.col("prev_low")).alias("low_change"),
                    (F.col("high") - F.col("prev_high")).alias("high_change"))


def hit_changes(hits: DataFrame, all_pts: DataFrame) -> DataFrame:
    """new / persisting / resolved codes between each snapshot and the one before it.

    Each day's distinct codes are tagged once as "this day" and once, moved
    to the next snapshot, as "previous day"; one aggregation per (pt, code)
    decides the status.  No join pairs rows of two days.
    """
    links = previous_snapshot(all_pts)
    codes = (hits.where(F.col("house_code").isNotNull() & (F.col("house_code") != ""))
             .select("pt", "house_code").distinct())
    nxt = links.select(F.col("prev_pt").alias("pt"), F.col("pt").alias("next_pt"))
    this_day = codes.join(links, "pt", "inner").select(
        "pt", "prev_pt", "house_code", F.lit(1).alias("in_p"), F.lit(0).alias("in_q"))
    prev_day = codes.join(nxt, "pt", "inner").select(
        F.col("next_pt").alias("pt"), F.col("pt").alias("prev_pt"), "house_code",
        F.lit(0).alias("in_p"), F.lit(1).alias("in_q"))
    both = this_day.unionByName(prev_day).groupBy("pt", "prev_pt", "house_code").agg(
        F.max("in_p").alias("in_p"), F.max("in_q").alias("in_q"))
    status = (F.when((F.col("in_p") == 1) & (F.col("in_q") == 1), F.lit("persisting"))
              .when(F.col("in_p") == 1, F.lit("new")).otherwise(F.lit("resolved")))
    return both.select("pt", "prev_pt", "house_code", status.alias("status"))


def day_hits(hits: DataFrame) -> DataFrame:
    """The low-price codes of each snapshot, with their least price."""
    return (hits.where(F.col("house_code").isNotNull() & (F.col("house_code") != ""))
            .groupBy("pt", "house_code").agg(F.min("rent_price_listing").alias("min_price")))


def hit_history(days: DataFrame) -> DataFrame:
    """First and last snapshot, number of snapshots and least price of each code in `day_hits`."""
    return days.groupBy("house_code").agg(
        F.min("pt").alias("first_pt"), F.max("pt").alias("last_pt"),
        F.count(F.lit(1)).alias("snapshots_hit"), F.min("min_price").alias("min_price"))
