"""Unchanged periods of listings over daily snapshots, kept up to date by merging.

A period is a longest run of consecutive snapshots in which a listing is present
with the same price and status.  Snapshots merge in any order: one in the middle
cuts the periods that span it, and what then fits together is joined again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricefence.operators.quartiles import clean_value

PERIODS = "house_code string, from_pt string, to_pt string, snapshots long, price double, online boolean"


def listing_states(listings: DataFrame, online_status: str) -> DataFrame:
    """(house_code, pt, price, online): lowest usable price and whether any row is online.

    Rows with a NULL or empty code are left out.
    """
    online = F.max(F.coalesce(F.col("house_status") == F.lit(online_status), F.lit(False)))
    return (listings.where("house_code <> ''").groupBy("house_code", "pt")
            .agg(F.min(clean_value("rent_price_listing")).alias("price"), online.alias("online")))


def merge_periods(periods: DataFrame, known: Sequence[str], states: DataFrame, fresh: Sequence[str]) -> DataFrame:
    """`periods` over the snapshots `known`, with those in `fresh` added or replaced by `states`.

    The result equals periods built from all snapshots at once, whatever the
    order of merges.  Only periods and new states are sorted, never the days
    that a period spans.
    """
    spark = periods.sparkSession
    days = sorted(set(known) | set(fresh))
    # One small row per snapshot.
    numbers = spark.createDataFrame(list(enumerate(days)), "day int, pt string")
    day = lambda name, pt: F.broadcast(numbers.select(F.col("day").alias(name), F.col("pt").alias(pt)))
    merged = states.where(F.col("pt").isin(list(fresh))).join(day("first", "pt"), "pt").select(
        "house_code", "first", F.col("first").alias("last"), "price", "online")
    if known:
        # What is left of a period once the new snapshots are cut out of it.
        cuts = F.filter(F.array(*(F.lit(days.index(pt)) for pt in sorted(fresh))), lambda d: d.between(F.col("first"), F.col("last")))
        left = F.arrays_zip(F.concat(F.array("first"), F.transform(cuts, lambda d: d + 1)).alias("first"),
                            F.concat(F.transform(cuts, lambda d: d - 1), F.array("last")).alias("last"))
        old = periods.join(day("first", "from_pt"), "from_pt").join(day("last", "to_pt"), "to_pt")
        merged = merged.unionByName(old.select("house_code", "price", "online", F.explode(left).alias("d"))
                                    .select("house_code", "d.first", "d.last", "price", "online").where("first <= last"))
    order = Window.partitionBy("house_code").orderBy("first")
    same = (F.lag("last").over(order) + 1 == F.col("first")) & F.lag("price").over(order).eqNullSafe(F.col("price")) & (
        F.lag("online").over(order) == F.col("online"))
    runs = merged.withColumn("starts", (~F.coalesce(same, F.lit(False))).cast("int"))
    runs = runs.withColumn("run", F.sum("starts").over(order)).groupBy("house_code", "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.first("price").alias("price"), F.first("online").alias("online"))
    return (runs.join(day("first", "from_pt"), "first").join(day("last", "to_pt"), "last")
            .select("house_code", "from_pt", "to_pt", (F.col("last") - F.col("first") + 1).cast("long").alias("snapshots"), "price", "online"))
