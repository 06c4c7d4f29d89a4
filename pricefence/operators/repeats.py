"""Flats that are listed again under another code.

Flats are taken in order of listing: one that matches no earlier original is an
original, any other repeats the earliest original it matches.  Two flats match if
they share a unit code, or if they lie in one block with nearly equal floor areas
and share a brand or have nearly equal prices.

Flats are dealt into cells just wider than these tolerances, so matches lie in the
same or a neighbouring cell and a cell holds hardly more than one original.  Each
round takes the flats that are first in all cells around them as originals and
removes what matches them.  Only originals meet other flats, never all pairs of a block.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefence.sources.storage import materialize

AREA_TOLERANCE = 0.25
PRICE_TOLERANCE_PCT = 3
CELL = ["lane", "block_cell", "name_cell", "area_cell", "price_cell"]
FLAT = ["late", "listed_at", "house_code", "unit", "block", "brand", "area", "price"]
# Slightly wider than the tolerances, so that rounding never moves a match two cells away.
_AREA_STEP = AREA_TOLERANCE * 1.01
_PRICE_STEP = -math.log(1 - PRICE_TOLERANCE_PCT / 100) * 1.01
_FREE = -10**9  # price cell of a price of zero, far from all others


def _flat(row: str, name: str) -> Column:
    return F.col(f"{row}.{name}")


def _cells(row: str) -> Column:
    """The cells of a flat: by unit code, by block, area and brand, by block, area and price."""
    unit, block, brand, area, price = (_flat(row, c) for c in FLAT[3:])
    size = F.floor(area / _AREA_STEP)
    level = F.when(price > 0, F.floor(F.log(price) / _PRICE_STEP)).when(price == 0, F.lit(_FREE))
    none = F.lit(0).cast("long")

    def cell(lane, *parts):
        whole = parts[0].isNotNull()
        for part in parts[1:]:
            whole = whole & part.isNotNull()
        return F.when(whole, F.struct(F.lit(lane).alias("lane"), *(p.alias(n) for p, n in zip(cells[lane], CELL[1:]))))

    cells = [(none, unit, none, none), (block, brand, size, none), (block, F.lit(""), size, level)]
    return F.array_compact(F.array(cell(0, unit), cell(1, block, brand, size), cell(2, block, size, level)))


def _around(cells: DataFrame) -> DataFrame:
    """Each row once for its own cell (`own`) and once for every neighbouring one."""
    steps = [[(0, 0)], [(a, 0) for a in (-1, 0, 1)], [(a, p) for a in (-1, 0, 1) for p in (-1, 0, 1)]]
    moves = [F.array(*(F.struct(F.lit(a).alias("a"), F.lit(p).alias("p")) for a, p in lane)) for lane in steps]
    move = F.when(F.col("lane") == 0, moves[0]).when(F.col("lane") == 1, moves[1]).otherwise(moves[2])
    return (cells.withColumn("_move", F.explode(move)).withColumn("own", (F.col("_move.a") == 0) & (F.col("_move.p") == 0))
            .withColumn("area_cell", F.col("area_cell") + F.col("_move.a"))
            .withColumn("price_cell", F.col("price_cell") + F.col("_move.p")).drop("_move"))


def _in_cells(flats: DataFrame, row: str) -> DataFrame:
    return flats.select(row, F.inline(_cells(row)))


def same_unit(a: str, b: str) -> Column:
    return F.coalesce(_flat(a, "unit") == _flat(b, "unit"), F.lit(False))


def _match(a: str, b: str) -> Column:
    near = (_flat(a, "block") == _flat(b, "block")) & (F.abs(_flat(a, "area") - _flat(b, "area")) <= AREA_TOLERANCE)
    prices = _flat(a, "price"), _flat(b, "price")
    # greatest() skips NULL, but a NULL difference already fails
    close = 100 * F.abs(prices[0] - prices[1]) <= PRICE_TOLERANCE_PCT * F.greatest(*prices)
    alike = F.coalesce(_flat(a, "brand") == _flat(b, "brand"), F.lit(False)) | F.coalesce(close, F.lit(False))
    return same_unit(a, b) | F.coalesce(near & alike, F.lit(False))


def find_repeats(flats: DataFrame, broadcast_rows: int) -> DataFrame:
    """(flat, original): every repeat with the earliest original it matches, as structs.

    `flats` has one row per house_code, with listed_at, unit, block, brand, area and
    price; NULL matches nothing, nor does an infinite area or price.  A NULL time is last.
    """
    finite = lambda c: F.when(F.abs(c) < float("inf"), F.col(c)).alias(c)
    ordered = flats.select(F.col("listed_at").isNull().alias("late"), *FLAT[1:6], finite("area"), finite("price"))
    # Structs compare field by field; codes are unique, so what follows them is only carried along.
    rows = ordered.select(F.struct(*FLAT).alias("flat")).where(F.size(_cells("flat")) > 0)
    rows, left = materialize(rows, "flats")
    rest, found = rows, []
    while left:
        firsts = _in_cells(rest, "flat").groupBy(*CELL).agg(F.min("flat").alias("first"))
        around = _around(firsts).groupBy(*CELL).agg(F.min("first").alias("lowest"), F.min(F.when(F.col("own"), F.col("first"))).alias("flat"))
        won = around.where(F.col("flat") == F.col("lowest")).groupBy("flat").agg(F.count(F.lit(1)).alias("won"))
        originals, n = materialize(won.where(F.col("won") == F.size(_cells("flat"))).select(F.col("flat").alias("original")), "originals")
        found.append((originals, n))
        matched = _meet(rest, originals, n, broadcast_rows).select("flat.house_code").distinct()
        rest, left = materialize(rest.join(matched, F.col("flat.house_code") == matched["house_code"], "left_anti"), "undecided")
    if not found:
        return rows.select("flat", F.col("flat").alias("original"))
    originals = found[0][0]
    for more, _ in found[1:]:
        originals = originals.unionByName(more)
    pairs = _meet(rows, originals, sum(n for _, n in found), broadcast_rows)
    return (pairs.groupBy("flat").agg(F.min("original").alias("original"))
            .where(_flat("flat", "house_code") != _flat("original", "house_code")))


def _meet(flats: DataFrame, originals: DataFrame, n: int, broadcast_rows: int) -> DataFrame:
    """(flat, original) of every flat and the originals that it matches; an original matches itself."""
    # An original stands in at most 13 cells.
    side = _around(_in_cells(originals, "original")).drop("own")
    side = F.broadcast(side) if 13 * n <= broadcast_rows else side
    return _in_cells(flats, "flat").join(side, CELL).where(_match("flat", "original")).select("flat", "original")
