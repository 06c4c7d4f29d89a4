"""Attaching bands to listings and testing prices against them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefence.functions.ratios import fence_ratio
from pricefence.operators.joins import join_small


def exclude_sources(df: DataFrame, brands: Sequence[str], sources: Sequence[str],
                    brand_col: str = "app_source_brand", source_col: str = "app_source") -> DataFrame:
    """Drops rows of the given brands and feeds; a NULL brand or feed is dropped too."""
    return df.where(F.col(brand_col).isNotNull() & ~F.col(brand_col).isin(list(brands))
                    & F.col(source_col).isNotNull() & ~F.col(source_col).isin(list(sources)))


def attach_band(df: DataFrame, bands: DataFrame, keys: Sequence[str], band_cols: Sequence[str],
                band_rows: int, limit: int, how: str = "left") -> DataFrame:
    """Adds a band's columns on plain equality of `keys` (a NULL key matches nothing).

    `band_rows` is the counted size of `bands`; within `limit` it is broadcast.
    """
    side = bands.select(*keys, *band_cols)
    return join_small(df, side, band_rows, limit, on=list(keys), how=how)


def outside(price: Column, low: Column, high: Column) -> Column:
    """True below `low` or above `high`, false on or between the fences, NULL without a band or price."""
    p = F.when(~F.isnan(price), price)
    return (p < low) | (p > high)


def side_label(price: Column, low: Column, high: Column) -> Column:
    return F.when(price < low, F.lit("low")).when(price > high, F.lit("high"))


def flag_outliers(df: DataFrame, price: str, kinds: Sequence[str]) -> DataFrame:
    """Adds `<kind>_outlier` for each attached band kind."""
    out = df
    for kind in kinds:
        out = out.withColumn(
            f"{'area' if kind == 'bizcircle' else kind}_outlier",
            outside(F.col(price), F.col(f"low_price_{kind}_beijing"), F.col(f"high_price_{kind}_beijing")))
    return out


def strong_hits_filter(df: DataFrame) -> DataFrame:
    """Rows outside both bands; the two sides may differ."""
    return df.where(F.col("brand_outlier") & F.col("area_outlier"))


RATIO_COLUMNS = ("price_low_bizcircle_bili", "price_high_bizcircle_bili",
                 "price_low_brand_bili", "price_high_brand_bili")


def fence_ratios(df: DataFrame, price: str = "rent_price_listing") -> DataFrame:
    """Adds price over each fence of both bands (NULL for a zero fence)."""
    p = F.col(price)
    return (df.withColumn("price_low_bizcircle_bili", fence_ratio(p, F.col("low_price_bizcircle_beijing")))
            .withColumn("price_high_bizcircle_bili", fence_ratio(p, F.col("high_price_bizcircle_beijing")))
            .withColumn("price_low_brand_bili", fence_ratio(p, F.col("low_price_brand_beijing")))
            .withColumn("price_high_brand_bili", fence_ratio(p, F.col("high_price_brand_beijing"))))


def below_ratio(threshold: float, area: str = "price_low_bizcircle_bili",
                brand: str = "price_low_brand_bili") -> Column:
    """Both low ratios strictly below `threshold`; a NULL ratio fails."""
    return F.coalesce((F.col(area) < F.lit(threshold)) & (F.col(brand) < F.lit(threshold)), F.lit(False))


def above_ratio(threshold: float, area: str = "price_high_bizcircle_bili",
                brand: str = "price_high_brand_bili") -> Column:
    return F.coalesce((F.col(area) > F.lit(threshold)) & (F.col(brand) > F.lit(threshold)), F.lit(False))


def low_price_hits(df: DataFrame, ratio: float = 1.0) -> DataFrame:
    return df.where(below_ratio(ratio))


def severe_low_hits(df: DataFrame, ratio: float = 0.8) -> DataFrame:
    return df.where(below_ratio(ratio))


def high_price_hits(df: DataFrame, ratio: float = 1.0) -> DataFrame:
    return df.where(above_ratio(ratio))


def positive_fences(df: DataFrame) -> DataFrame:
    """Rows whose two lower fences are both strictly positive."""
    return df.where((F.col("low_price_brand_beijing") > 0) & (F.col("low_price_bizcircle_beijing") > 0))
