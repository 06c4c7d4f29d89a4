"""Quartiles without one member's rows, against leaving those rows out."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from pricefence.operators import leave_out
from pricefence.operators.quartiles import interpolated_quartiles, value_counts


@pytest.mark.parametrize("cells", [1000, 3])
def test_quartiles_equal_those_of_the_rows_left(spark, monkeypatch, cells):
    monkeypatch.setattr(leave_out, "CELLS", cells)
    draw = random.Random(cells)
    # Made up: one member with most rows of a group, runs of values that only one member has, and a member alone in its group.
    rows = [("a", draw.choice("vvvwxyz"), float(draw.choice([0, -50, 100, 100, draw.randint(1, 400)]))) for _ in range(600)]
    rows += [("a", "u", 1000.0 + i) for i in range(250)] + [("b", "x", 5.0), ("b", "x", 7.0), ("c", "x", 5.0), ("c", "y", 5.0), ("c", "y", 9.0)]
    df = spark.createDataFrame(rows, "circle string, merchant string, price double")
    found = leave_out.quartiles_without(value_counts(df, ["circle"], "price"), value_counts(df, ["circle", "merchant"], "price"),
                                        ["circle"], "merchant")
    found = {(r.circle, r.merchant): (r.q1, r.q3) for r in found.collect()}
    others = df.join(df.select("circle", F.col("merchant").alias("member")).distinct(), "circle").where("merchant <> member")
    expected = {(r.circle, r.member): (r.q1, r.q3) for r in interpolated_quartiles(others, ["circle", "member"], "price").collect()}
    assert found.keys() == expected.keys() and ("b", "x") not in found and len(found) == 8
    assert all(math.isclose(a, b, abs_tol=1e-9) for key in found for a, b in zip(found[key], expected[key]))
