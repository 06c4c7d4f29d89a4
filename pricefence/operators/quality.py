"""Data-quality checks of the inputs: repeats, missing values, doubled join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def listing_quality_profile(listings: DataFrame) -> DataFrame:
    """Per snapshot: rows, distinct rows (NULL = NULL, NaN = NaN) and missing/odd value counts.

    One aggregation groups equal rows (partially, map-side), and a second,
    small one per snapshot sums the copies, so the table is read and
    shuffled once.
    """
    cols = listings.columns
    rows = listings.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    price = F.col("rent_price_listing")

    def weighted(cond) -> F.Column:
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("long")

    out = rows.groupBy("pt").agg(
        F.sum(n).cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        weighted(F.col("house_code").isNull()).alias("null_house_code"),
        weighted(F.col("house_code") == F.lit("")).alias("empty_house_code"),
        weighted(price.isNull()).alias("null_price"),
        weighted(F.isnan(price)).alias("nan_price"),
        weighted((price <= 0) & ~F.isnan(price)).alias("nonpositive_price"),
        weighted(F.col("hdic_bizcircle_id").isNull()).alias("null_bizcircle"),
        weighted(F.col("app_source_brand").isNull()).alias("null_brand"),
    )
    return out.select("pt", "row_count", "distinct_rows", "null_house_code", "empty_house_code",
                      "null_price", "nan_price", "nonpositive_price", "null_bizcircle", "null_brand")


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Each distinct row that occurs more than once, with `copies`."""
    cols = df.columns
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1).select(*cols, "copies"))


def key_duplicates(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """(table_name, key_value, row_count, distinct_rows) for non-NULL keys in more than one row.

    Distinct full rows are counted by grouping on (key, row) first, so no
    group's rows are ever gathered into one task.
    """
    cols = df.columns
    keyed = df.where(F.col(key).isNotNull())
    per_row = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    out = per_row.groupBy(F.col(key).cast("string").alias("key_value")).agg(
        F.sum("_n").cast("long").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
    return out.where(F.col("row_count") > 1).select(
        F.lit(table_name).alias("table_name"), "key_value", "row_count", "distinct_rows")
