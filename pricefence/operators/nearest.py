"""The nearest rows of a group for each query row, without comparing all pairs.

Every peer gets its place in its group's order by value, counted upwards and
downwards.  A query then asks for a few places on either side of its own value,
so the join grows with the number of queries and not with the size of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricefence.operators.quartiles import value_bucket


def _first(peers: DataFrame, keys: Sequence[str], own: str, order: Sequence[Column], n: int) -> DataFrame:
    """The first 2n rows of each key as `_r` counts them, at most n of which share `own`.

    Whichever `own` a query leaves out, the first n of the others are among
    them.  Both limits apply before rows are shuffled too, so a hot key costs little.
    """
    each = F.row_number().over(Window.partitionBy(*keys, own).orderBy(*order))
    few = peers.withColumn("_r", each).where(F.col("_r") <= n)
    return few.withColumn("_r", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("_r") <= 2 * n)


def _places(counts: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """(group, value, _n, _below, _all): rows with this value, with lower ones, and in the group.

    Values are summed in coarse buckets first, so a large group is spread over tasks.
    """
    counts = counts.groupBy(*group, value).agg(F.sum("_n").alias("_n")).withColumn("_b", value_bucket(F.col(value)))
    over_group = Window.partitionBy(*group).orderBy("_b")
    buckets = counts.groupBy(*group, "_b").agg(F.sum("_n").alias("_size"))
    buckets = buckets.select(
        *group, "_b", (F.sum("_size").over(over_group) - F.col("_size")).alias("_before"),
        F.sum("_size").over(Window.partitionBy(*group)).alias("_all"))
    inside = F.sum("_n").over(Window.partitionBy(*group, "_b").orderBy(value)) - F.col("_n")
    return (counts.withColumn("_inside", inside).join(buckets, [*group, "_b"])
            .select(*group, value, "_n", (F.col("_before") + F.col("_inside")).alias("_below"), "_all"))


def nearest_peers(queries: DataFrame, peers: DataFrame, group: Sequence[str], value: str, own: str,
                  ties: Sequence[str], n: int, prefix: str = "peer_") -> DataFrame:
    """Each query row with its n nearest peers of the same group and another `own`.

    Nearest is the smallest absolute difference of `value`, unknown last, then
    `ties` and the peer's value in ascending order, NULL last.  The peers'
    columns other than `group` get `prefix`.  Query rows must differ from each
    other; a query with fewer peers gets fewer rows, and NULL in `group` or
    `own` matches nothing.  Values must not be NaN.
    """
    group, asked = list(group), queries.columns
    order = [F.col(c).asc_nulls_last() for c in ties]
    known = _first(peers.where(F.col(value).isNotNull()), [*group, value], own, order, n)
    unknown = _first(peers.where(F.col(value).isNull()), group, own, order, n)
    first = _first(peers, group, own, [*order, F.col(value).asc_nulls_last()], n)

    places = _places(known.select(*group, value, F.lit(1).alias("_n")).unionByName(
        queries.where(F.col(value).isNotNull()).select(*group, value, F.lit(0).alias("_n"))), group, value)
    side = lambda name, at: F.struct(F.lit(name).alias("_side"), at.cast("long").alias("_at"))
    columns = [c for c in peers.columns if c not in group]
    shown = [*group, *(F.col(c).alias(prefix + c) for c in columns)]
    above_it = F.col("_all") - F.col("_below") - F.col("_n")
    offered = (known.join(places, [*group, value])
               .select(*shown, F.inline(F.array(side("up", F.col("_below") + F.col("_r")), side("down", above_it + F.col("_r")))))
               .unionByName(unknown.select(*shown, F.inline(F.array(side("unknown", F.col("_r"))))))
               .unionByName(first.select(*shown, F.inline(F.array(side("first", F.col("_r")))))))

    # Rows of the query's own code take up places, so it asks for as many more.
    mine = known.join(queries.select(*group, own).distinct(), [*group, own], "left_semi").groupBy(*group, own).agg(F.count(F.lit(1)).alias("_mine"))
    placed = queries.where(F.col(value).isNotNull()).join(places, [*group, value]).join(mine, [*group, own], "left")
    wanted = F.lit(n) + F.coalesce("_mine", F.lit(0))
    span = lambda name, before: F.transform(F.sequence(F.lit(1).cast("long"), wanted), lambda i: side(name, before + i))
    start = lambda name: F.transform(F.sequence(F.lit(1), F.lit(2 * n)), lambda i: side(name, i))
    asks = (placed.select(*asked, F.inline(F.concat(
                span("up", F.col("_below")), span("down", F.col("_all") - F.col("_below")), start("unknown"))))
            .unionByName(queries.where(F.col(value).isNull()).select(*asked, F.inline(start("first")))))

    other = F.col(prefix + own)
    found = asks.join(offered, [*group, "_side", "_at"]).where(other != F.col(own))
    distance = F.abs(F.col(value) - F.col(prefix + value))
    rank = F.row_number().over(Window.partitionBy(*asked).orderBy(
        distance.asc_nulls_last(), *(F.col(prefix + c).asc_nulls_last() for c in [*ties, value])))
    return found.withColumn("_rank", rank).where(F.col("_rank") <= n).select(*asked, *(prefix + c for c in columns))
