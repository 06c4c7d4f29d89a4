"""Peer-group price statistics and normal price bands.

The band of a group is [q1 - k*iqr, q3 + k*iqr]; it is kept only when its
width (1 + 2k)*iqr is strictly greater than `min_width`.  Everything works
over any grouping keys and any value column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefence.operators.joins import join_null_safe
from pricefence.operators.quartiles import W, X, clean_value, quartiles_from_counts, value_counts


def group_quartiles(df: DataFrame, keys: Sequence[str], value: str, method: str = "cdf",
                    accuracy: int = 10000) -> DataFrame:
    """(keys, house_number, price_count, q1, q3) for every group with a price.

    house_number counts all rows; price_count the rows with a usable price.

    `cdf` is exact and interpolating; `approx` uses mergeable sketches for
    very large groups of varied values.
    """
    keys = list(keys)
    if method == "approx":
        return (df.groupBy(*keys)
                .agg(F.count(F.lit(1)).alias("house_number"), F.count(clean_value(value)).alias("price_count"),
                     F.percentile_approx(clean_value(value), [0.25, 0.75], accuracy).alias("_qs"))
                .where(F.col("price_count") > 0)
                .select(*keys, "house_number", "price_count", F.col("_qs")[0].alias("q1"),
                        F.col("_qs")[1].alias("q3")))
    if method != "cdf":
        raise ValueError(f"unknown quartile method {method!r}")
    return quartiles_from_counts(value_counts(df, keys, value), keys)


def with_fences(stats: DataFrame, k: float | Column) -> DataFrame:
    """Adds iqr, low, high and width = (1 + 2k) * iqr; nothing is rounded or clamped."""
    k = F.lit(k)
    iqr = F.col("q3") - F.col("q1")
    return (stats.withColumn("iqr", iqr)
            .withColumn("low", F.col("q1") - k * F.col("iqr"))
            .withColumn("high", F.col("q3") + k * F.col("iqr"))
            .withColumn("width", (1.0 + 2.0 * k) * F.col("iqr")))


def min_width_gate(stats: DataFrame, min_width: float | Column) -> DataFrame:
    """Keeps groups whose band is strictly wider than `min_width` (NULL width fails)."""
    return stats.where(F.col("width") > F.lit(min_width))


def price_stats(df: DataFrame, keys: Sequence[str], value: str, k: float = 0.5) -> DataFrame:
    """Full statistics per group, before the width gate.

    house_number counts every row; mean and population deviation of the
    non-NULL, non-NaN values are rounded to one decimal, halves away from
    zero; q1, q3, iqr, low, high and width as in `group_quartiles`.
    """
    keys = list(keys)
    v = clean_value(value)
    moments = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("house_number"),
        F.round(F.avg(v), 1).alias("mean_price"),
        F.round(F.stddev_pop(v), 1).alias("std_price"),
    )
    qs = quartiles_from_counts(value_counts(df, keys, value), keys).drop("price_count", "house_number")
    out = with_fences(join_null_safe(moments, qs, keys, "left"), k)
    return out.select(*keys, "house_number", "mean_price", "std_price", "q1", "q3",
                      "iqr", "low", "high", "width")


def price_bands(df: DataFrame, keys: Sequence[str], value: str, k: float = 0.5,
                min_width: float = 300.0, method: str = "cdf", accuracy: int = 10000) -> DataFrame:
    """(keys, house_number, price_count, q1, q3, low, high) of every group that has a band."""
    keys = list(keys)
    stats = with_fences(group_quartiles(df, keys, value, method, accuracy), k)
    return min_width_gate(stats, min_width).select(*keys, "house_number", "price_count", "q1", "q3", "low", "high")


def rename_band(bands: DataFrame, kind: str) -> DataFrame:
    """Band columns under the job's published names for `kind` ('brand' or 'bizcircle')."""
    return (bands.withColumnRenamed("house_number", f"house_number_{kind}_beijing")
            .withColumnRenamed("low", f"low_price_{kind}_beijing")
            .withColumnRenamed("high", f"high_price_{kind}_beijing"))


__all__ = ["group_quartiles", "with_fences", "min_width_gate", "price_stats", "price_bands",
           "rename_band", "stack_groupings", "grouped_bands", "X", "W"]


GROUP_KIND, GROUP_CODE = "group_kind", "group_code"


def stack_groupings(df: DataFrame, common: Sequence[str], groupings: dict[str, str], value: str) -> DataFrame:
    """One row per input row and grouping: (group_kind, common keys, group_code as text, value).

    A single scan feeds every grouping through one `explode`, so bands for
    several peer groupings cost one pass over the listings and one shuffle.
    """
    items = F.explode(F.array(*[
        F.struct(F.lit(kind).alias(GROUP_KIND), F.col(col).cast("string").alias(GROUP_CODE))
        for kind, col in groupings.items()]))
    return (df.select(*common, value, items.alias("_g"))
            .select(F.col(f"_g.{GROUP_KIND}").alias(GROUP_KIND), *common,
                    F.col(f"_g.{GROUP_CODE}").alias(GROUP_CODE), value))


def grouped_bands(df: DataFrame, common: Sequence[str], groupings: dict[str, str], value: str, k: float = 0.5,
                  min_width: float = 300.0, method: str = "cdf", accuracy: int = 10000) -> DataFrame:
    """Bands of every grouping in one long table keyed by (group_kind, common keys, group_code)."""
    stacked = stack_groupings(df, common, groupings, value)
    return price_bands(stacked, [GROUP_KIND, *common, GROUP_CODE], value, k, min_width, method, accuracy)
