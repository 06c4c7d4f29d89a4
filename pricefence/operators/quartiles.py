"""Group quartiles by the interpolating cumulative-count rule.

For a group of n values with distinct values x_1 < ... < x_m, counts w_i and
running counts c_i (c_0 = 0), the p-quantile takes the first i with
c_i >= p*n and is x_1 when i = 1, else
x_(i-1) + (p*n - c_(i-1)) * (x_i - x_(i-1)) / w_i.
It depends only on the multiset of values, never on partitioning or order.

Distributed plan:
1. `value_counts`: (group, value) -> weight, with map-side partial
   aggregation, so rows shrink to distinct values before the shuffle.
2. Distinct values are cut into coarse, order-preserving buckets that do
   not depend on the value's unit: about `resolution` buckets per e-fold of
   |value| (0.5% of relative range each by default), mirrored for negative
   values, with zero alone between them.  Running counts are computed inside
   (group, bucket) windows, so a hot group's values are spread over many
   tasks, and bucket offsets come from a small per-group window over bucket
   totals (one row per bucket).
3. For each p, the one crossing row per group is kept and interpolated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricefence.operators.joins import join_null_safe

X, W = "_x", "_w"
DEFAULT_RESOLUTION = 200.0


def value_bucket(x, resolution: float = DEFAULT_RESOLUTION):
    """Order-preserving bucket id of a double: negatives < zero (bucket 0) < positives.

    The natural log is monotone, so equal or larger |x| never gets a smaller
    magnitude bucket; the offset keeps every magnitude bucket above zero.
    """
    offset = int(750 * resolution) + 1
    mag = F.floor(F.least(F.log(F.abs(x)) * F.lit(float(resolution)), F.lit(1e15))) + F.lit(offset)
    # a NULL value stays in the NULL bucket
    return F.when(x > 0, mag).when(x < 0, -mag).when(x == 0, F.lit(0).cast("long"))


def clean_value(value: str):
    """The value as a double with NaN treated as NULL (Spark orders NaN above all numbers)."""
    v = F.col(value).cast("double")
    return F.when(~F.isnan(v), v)


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(keys, _x, _w): weight of every distinct value per group, NULL/NaN as one NULL value."""
    return df.groupBy(*keys, clean_value(value).alias(X)).agg(F.count(F.lit(1)).alias(W))


def running_counts(counts: DataFrame, keys: Sequence[str], resolution: float = DEFAULT_RESOLUTION) -> DataFrame:
    """Every distinct value of a group with the rows up to it, computed bucket by bucket.

    Adds `_c` (rows up to and including the value), `_x_prev` (the value
    before), `_n` (rows with a value) and `_all` (all rows of the group).
    """
    keys = list(keys)
    vc = counts.withColumn("_b", value_bucket(F.col(X), resolution))

    per_bucket = vc.groupBy(*keys, "_b").agg(F.sum(W).alias("_bw"), F.max(X).alias("_bmax"))
    over_group = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("_b"))
    whole = Window.partitionBy(*keys)
    real = F.col("_b").isNotNull()
    per_bucket = (
        per_bucket
        .withColumn("_before", F.coalesce(
            F.sum(F.when(real, F.col("_bw"))).over(over_group.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
        .withColumn("_prev_max", F.lag("_bmax").over(over_group))
        .withColumn("_n", F.coalesce(F.sum(F.when(real, F.col("_bw"))).over(whole), F.lit(0)))
        .withColumn("_all", F.sum("_bw").over(whole))
        .where(real)
        .drop("_bw", "_bmax")
    )

    in_bucket = Window.partitionBy(*keys, "_b").orderBy(X)
    # rows of the NULL bucket get window values too, but the inner join drops them
    vc = (vc
          .withColumn("_c_in", F.sum(W).over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
          .withColumn("_prev_in", F.lag(X).over(in_bucket)))

    return (join_null_safe(vc, per_bucket, [*keys, "_b"])
            .select(*keys, X, W, "_n", "_all", (F.col("_before") + F.col("_c_in")).alias("_c"),
                    F.coalesce("_prev_in", "_prev_max").alias("_x_prev")))


def quartiles_from_counts(counts: DataFrame, keys: Sequence[str],
                          probs: Sequence[float] = (0.25, 0.75),
                          names: Sequence[str] = ("q1", "q3"),
                          resolution: float = DEFAULT_RESOLUTION) -> DataFrame:
    """(keys, house_number, price_count, q...) for groups with at least one non-NULL value.

    `counts` may hold a NULL value per group (its missing or NaN rows): it
    forms a bucket of its own, sorted last, so it adds to house_number but
    not to the running counts.  Everything downstream of `counts` works on
    distinct values only, so the raw rows are read and shuffled once.
    """
    keys = list(keys)
    j = running_counts(counts, keys, resolution)
    c, x_prev, n = F.col("_c"), F.col("_x_prev"), F.col("_n")
    c_prev = c - F.col(W)

    crossing, value = [], []
    for p in probs:
        target = F.lit(float(p)) * n
        crossing.append((c >= target) & (c_prev < target))
        value.append(F.when(x_prev.isNull(), F.col(X)).otherwise(
            x_prev + (target - c_prev) * (F.col(X) - x_prev) / F.col(W)))

    any_cross = crossing[0]
    for cond in crossing[1:]:
        any_cross = any_cross | cond
    return (j.where(any_cross)
            .groupBy(*keys)
            .agg(F.max("_all").alias("house_number"), F.max(n).alias("price_count"),
                 *[F.max(F.when(cond, v)).alias(name) for cond, v, name in zip(crossing, value, names)]))


def interpolated_quartiles(df: DataFrame, keys: Sequence[str], value: str,
                           probs: Sequence[float] = (0.25, 0.75),
                           names: Sequence[str] = ("q1", "q3"),
                           resolution: float = DEFAULT_RESOLUTION) -> DataFrame:
    """Quartiles of `value` per group of `keys`; NULL and NaN values are left out."""
    return quartiles_from_counts(value_counts(df, keys, value), keys, probs, names, resolution)


def approx_quartiles(df: DataFrame, keys: Sequence[str], value: str, accuracy: int = 10000,
                     probs: Sequence[float] = (0.25, 0.75),
                     names: Sequence[str] = ("q1", "q3")) -> DataFrame:
    """Observed-value quartiles with rank error at most n/accuracy (mergeable sketches)."""
    qs = F.percentile_approx(clean_value(value), list(probs), accuracy)
    out = df.groupBy(*keys).agg(F.count(clean_value(value)).alias("price_count"), qs.alias("_qs"))
    return out.select(*keys, "price_count", *[F.col("_qs")[i].alias(nm) for i, nm in enumerate(names)])
