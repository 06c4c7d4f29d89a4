"""Seeded samples and review sets with row identity.

Rows equal in value are still distinct rows.  Identity is the row's values
plus a copy number 1..k among its k equal copies; copies are numbered by
aggregating equal rows and exploding the count, which is mergeable and safe
for a value repeated any number of times.  The order of a sample is a seeded
hash of that identity, so the same inputs and seed pick the same rows under
any partitioning.  The top-n is a `TakeOrderedAndProject`: each task keeps
n rows and one task merges them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROW_ID, COPY = "_row_id", "_copy"


def with_row_identity(df: DataFrame) -> DataFrame:
    """Adds `_row_id`, a SHA-256 of the row's values and copy number, unique per row."""
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    exploded = grouped.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias(COPY))
    ident = F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols], F.col(COPY))), 256)
    return exploded.withColumn(ROW_ID, ident)


def sample_order(seed: int) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.col(ROW_ID))


def seeded_sample(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, chosen by the seed.

    The returned frame keeps `_row_id` so it can be matched back.
    """
    ided = df if ROW_ID in df.columns else with_row_identity(df)
    return ided.orderBy(sample_order(seed), F.col(ROW_ID)).limit(int(n))


def review_flags(rows: DataFrame, sample_ids: DataFrame, severe: Column, n: int) -> DataFrame:
    """Merge of a sample and the severe rows, each row at most once, with both flags.

    `sample_ids` holds at most n identities, so broadcasting it is bounded by n.
    The merge fails if an identity would appear twice.
    """
    ids = sample_ids.select(ROW_ID, F.lit(1).alias("in_sample"))
    flagged = (rows.join(F.broadcast(ids), ROW_ID, "left")
               .withColumn("in_sample", F.coalesce(F.col("in_sample"), F.lit(0)).cast("int"))
               .withColumn("is_severe", F.when(severe, F.lit(1)).otherwise(F.lit(0)).cast("int"))
               .where((F.col("in_sample") == 1) | (F.col("is_severe") == 1)))
    once = F.count(F.lit(1)).over(Window.partitionBy(ROW_ID))
    return flagged.withColumn(
        "in_sample",
        F.when(once > 1, F.raise_error(F.lit("a review row would appear twice"))).otherwise(F.col("in_sample")))


def review_overlap(sample: DataFrame, severe: DataFrame) -> DataFrame:
    """Sampled rows that are also severe (intersection by identity)."""
    return sample.join(severe.select(ROW_ID), ROW_ID, "left_semi")


def severe_only(sample: DataFrame, severe: DataFrame) -> DataFrame:
    """Severe rows that were not sampled (difference by identity)."""
    return severe.join(sample.select(ROW_ID), ROW_ID, "left_anti")
