"""Quartiles of a group as they would be without the rows of one of its members.

Each member gets quartiles of its own, yet a group's values are never copied for
each member.  Between two values of a member, the rows left in the group differ
from all its rows by a constant, so a position among the rows left is a position
among all rows, moved by the member's rows before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricefence.operators.quartiles import W, X, running_counts
from pricefence.sources.storage import materialize

# Cells that a group's positions are dealt into, so that looking one up reads few values.
CELLS = 1000


def quartiles_without(counts: DataFrame, own: DataFrame, keys: Sequence[str], member: str,
                      probs: Sequence[float] = (0.25, 0.75), names: Sequence[str] = ("q1", "q3")) -> DataFrame:
    """(keys, member, q...) of each group's values without those of the member.

    `counts` holds the weight of every distinct value of a group, `own` the part
    of it that belongs to each member; a row can belong to several.  Neither holds
    NULL keys or values.  A member that owns all values of a group gets no row.
    The rule is that of `quartiles_from_counts`.
    """
    keys, pair = list(keys), [*keys, member]
    groups, _ = materialize(running_counts(counts, keys).select(*keys, X, W, "_c", "_n"), "group_counts")
    each = Window.partitionBy(*pair)
    mine = own.withColumnRenamed(W, "_own").join(groups.drop(W), [*keys, X]).select(
        *pair, X, "_own", "_n", (F.col("_c") - F.sum("_own").over(each.orderBy(X))).alias("_left"),
        (F.col("_n") - F.sum("_own").over(each)).alias("_rest"))
    mine, _ = materialize(mine, "member_counts")

    cell = lambda position: F.floor((position - 1) / F.ceil(F.col("_n") / CELLS))
    places = groups.select(*keys, X, W, "_c", F.explode(F.sequence(cell(F.col("_c") - F.col(W) + 1), cell(F.col("_c")))).alias("_cell"))

    def value_at(asked: DataFrame, position: str) -> DataFrame:
        """The value at a position (from 1) among the rows left, and `_before`, the rows left before that value."""
        moved = F.col(position) + F.sum(F.when(F.col("_left") < F.col(position), F.col("_own")).otherwise(0))
        found = (asked.join(mine.select(*pair, "_left", "_own"), pair).groupBy(*asked.columns).agg(moved.alias("_at"))
                 .withColumn("_cell", cell(F.col("_at"))).join(places, [*keys, "_cell"])
                 .where(F.col("_at").between(F.col("_c") - F.col(W) + 1, F.col("_c"))))
        return found.withColumn("_before", F.col("_c") - F.col(W) - F.col("_at") + F.col(position))

    wanted = F.inline(F.array(*(F.struct(F.lit(name).alias("_name"), F.lit(float(p)).alias("_p")) for name, p in zip(names, probs))))
    asked = mine.where("_rest > 0").select(*pair, "_n", "_rest").distinct().select(*pair, "_n", "_rest", wanted)
    asked = asked.select(*pair, "_n", "_name", (F.col("_p") * F.col("_rest")).alias("_target"))
    crossed = value_at(asked.withColumn("_rank", F.ceil("_target")), "_rank").join(mine.select(*pair, X, "_own"), [*pair, X], "left")
    crossed, _ = materialize(crossed.select(*pair, "_n", "_name", "_target", F.col(X).alias("_value"), F.col("_before").alias("_prev"),
                                            (F.col(W) - F.coalesce("_own", F.lit(0))).alias("_weight")), "crossed_values")
    # The last row left before the value gives the value to interpolate from.
    between = F.col(X) + (F.col("_target") - F.col("_prev")) * (F.col("_value") - F.col(X)) / F.col("_weight")
    values = value_at(crossed.where("_prev > 0"), "_prev").select(*pair, "_name", between.alias("_value")).unionByName(
        crossed.where("_prev = 0").select(*pair, "_name", "_value"))
    return values.groupBy(*pair).agg(*(F.max(F.when(F.col("_name") == name, F.col("_value"))).alias(name) for name in names))
