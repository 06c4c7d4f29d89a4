"""Price counts pooled over several snapshots, for groups too small to judge on one day.

Rows shrink to counts of distinct prices per day before they are shared out over
the windows that they serve, so a longer window costs counts, not rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricefence.operators.bands import GROUP_CODE, GROUP_KIND, stack_groupings
from pricefence.operators.quartiles import W, X, clean_value


def pooled_counts(df: DataFrame, snapshots: Sequence[str], days: int, code: str, common: Sequence[str],
                  groupings: dict[str, str], value: str) -> DataFrame:
    """(group_kind, pt, common, group_code, _x, _w): weights of distinct values over the window that ends at each pt.

    A window holds the last `days` of `snapshots`.  Each `code` counts with its rows of
    the latest snapshot of the window that has any; rows without a code count
    on their own day only.
    """
    # One small row per snapshot.
    numbers = df.sparkSession.createDataFrame(list(enumerate(sorted(snapshots))), "day int, pt string")
    has_code = F.coalesce(F.col(code) != "", F.lit(False))
    group_columns = list(groupings.values())
    rows = (df.join(F.broadcast(numbers), "pt")
            .groupBy(F.when(has_code, F.col(code)).alias("_code"), "day", *common, *group_columns, clean_value(value).alias(X))
            .agg(F.count(F.lit(1)).alias(W)))
    # Rows without a code need no neighbours, so they are spread over tasks.
    spread = F.when(F.col("_code").isNull(), F.xxhash64("day", *group_columns, X))
    later = Window.partitionBy("_code", spread).orderBy(-F.col("day")).rangeBetween(Window.unboundedPreceding, -1)
    last = F.least(F.col("day") + (days - 1), F.min("day").over(later) - 1, F.lit(len(snapshots) - 1))
    rows = rows.withColumn("_last", F.when(F.col("_code").isNull(), F.col("day")).otherwise(last))
    stacked = stack_groupings(rows, [*common, "day", "_last", W], groupings, X)
    keys = [GROUP_KIND, *common, GROUP_CODE, X]
    daily = stacked.groupBy(*keys, "day", "_last").agg(F.sum(W).alias(W))
    served = daily.select(*keys, W, F.explode(F.sequence("day", "_last")).alias("day"))
    return served.groupBy(*keys, "day").agg(F.sum(W).alias(W)).join(F.broadcast(numbers), "day").drop("day")
