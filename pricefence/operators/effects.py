"""Least squares with a slope and two large sets of group effects.

Minimises the sum of (y - constant - slope * x - effect of a - effect of b)^2
plus the sum of all squared effects.  Rows shrink to a few sums for each pair of
groups, once.  The equations are then solved by conjugate gradients: in each
round Spark multiplies all pairs with the current direction, and only one number
for each group comes back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefence.operators.joins import join_null_safe
from pricefence.sources.storage import materialize


@dataclass(frozen=True)
class GroupEffects:
    """`a_effects` and `b_effects` have columns `code` and `effect`."""

    constant: float
    slope: float
    a_effects: DataFrame
    b_effects: DataFrame


def _numbered(pairs: DataFrame, column: str, first: int) -> tuple[DataFrame, list]:
    codes = sorted(r[0] for r in pairs.select(column).distinct().collect() if r[0] is not None)
    rows = [(code, first + i) for i, code in enumerate(codes)]
    schema = f"{column} {pairs.schema[column].dataType.simpleString()}, {column}_at int"
    return pairs.sparkSession.createDataFrame(rows, schema), codes


def fit_group_effects(rows: DataFrame, x: str, y: str, a: str, b: str, tolerance: float = 1e-13,
                      max_rounds: int = 500) -> GroupEffects | None:
    """The least-squares fit over `rows`; None without rows.

    `x` and `y` must be finite.  A NULL group has no effect.  If all `x` are
    equal, the slope is 0.  The numbers of groups are taken to fit into memory.
    """
    spark = rows.sparkSession
    about = rows.agg(F.count(F.lit(1)), F.avg(x), F.min(x), F.max(x), F.avg(y)).first()
    if not about[0]:
        return None
    n, x_mean, x_min, x_max, y_mean = about
    # Centred values keep the sums small and the equations well separated.
    dx, dy = F.col(x) - F.lit(x_mean), F.col(y) - F.lit(y_mean)
    pairs = rows.groupBy(a, b).agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum(dx).alias("x"), F.sum(dy).alias("y"),
                                   F.sum(dx * dx).alias("xx"), F.sum(dx * dy).alias("xy"))
    pairs, _ = materialize(pairs, "pair_sums")
    a_numbers, a_codes = _numbered(pairs, a, 2)
    b_numbers, b_codes = _numbered(pairs, b, 2 + len(a_codes))
    size = 2 + len(a_codes) + len(b_codes)
    # A NULL group points behind the last number, where nothing is kept.
    at = lambda c: F.coalesce(f"{c}_at", F.lit(size)).alias(f"{c}_at")
    numbered = join_null_safe(join_null_safe(pairs, a_numbers, [a], "left"), b_numbers, [b], "left")
    sums, _ = materialize(numbered.select(at(a), at(b), "n", "x", "y", "xx", "xy"), "numbered_pair_sums")

    def total(multiply) -> np.ndarray:
        """The sum over all pairs of what `multiply` gives for the constant, the slope and both groups."""
        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.zeros(size + 1)
            for batch in batches:
                a_at, b_at, *sums = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
                by_pair, by_slope = multiply(a_at, b_at, *sums)
                out[0] += by_pair.sum()
                out[1] += by_slope.sum()
                out += np.bincount(a_at, by_pair, size + 1) + np.bincount(b_at, by_pair, size + 1)
            used = np.flatnonzero(out[:size])
            yield pa.RecordBatch.from_pydict({"at": pa.array(used, pa.int32()), "value": pa.array(out[used])})

        result = np.zeros(size)
        for at_, value in sums.mapInArrow(part, "at int, value double").groupBy("at").agg(F.sum("value")).collect():
            result[at_] = value
        return result

    penalty = np.r_[0.0, 0.0, np.ones(size - 2)]
    flat = x_min == x_max

    def times(vector: np.ndarray) -> np.ndarray:
        shared = spark.sparkContext.broadcast(np.r_[vector, 0.0])

        def multiply(a_at, b_at, n, x, y, xx, xy):
            v = shared.value
            level = v[0] + v[a_at] + v[b_at]
            return n * level + x * v[1], x * level + xx * v[1]

        product = total(multiply) + penalty * vector
        shared.destroy()
        if flat:
            product[1] = 0.0
        return product

    right = total(lambda a_at, b_at, n, x, y, xx, xy: (y, xy))
    scale = total(lambda a_at, b_at, n, x, y, xx, xy: (n, xx)) + penalty
    if flat:
        right[1] = 0.0
    inverse = np.divide(1.0, scale, out=np.zeros(size), where=scale > 0)
    found, rest = np.zeros(size), right
    step = inverse * rest
    direction, energy = step, rest @ step
    enough = tolerance ** 2 * energy
    for _ in range(max_rounds):
        if energy <= enough:
            break
        moved = times(direction)
        length = energy / (direction @ moved)
        found, rest = found + length * direction, rest - length * moved
        step = inverse * rest
        before, energy = energy, rest @ step
        direction = step + energy / before * direction

    def effects(column: str, codes: list, first: int) -> DataFrame:
        schema = f"code {pairs.schema[column].dataType.simpleString()}, effect double"
        return spark.createDataFrame([(code, float(found[first + i])) for i, code in enumerate(codes)], schema)

    slope = float(found[1])
    return GroupEffects(y_mean + float(found[0]) - slope * x_mean, slope, effects(a, a_codes, 2), effects(b, b_codes, 2 + len(a_codes)))
