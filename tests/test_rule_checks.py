"""Repeated flats and pooled bands against plain versions, on odd made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pricefence.plans import rule_checks
from pricefence.sources import schemas
from tables import PT, listing


def plain_repeats(rows):
    """One flat after another, each held against all originals so far."""
    clean = lambda v: None if v is None or v != v else v
    last = lambda *values: tuple((v is None, v or 0 if not isinstance(v, str) else v) for v in values)
    flats = {}
    for r in rows:
        code, block, unit, brand, area, price = r.house_code, r.hdic_resblock_id, r.app_source_pkid, r.app_source_brand, clean(r.rent_area), clean(r.rent_price_listing)
        time = r.app_plat_ctime and r.app_plat_ctime.replace("/", "-")
        flat = (last(time, block, unit, brand, area, price), code, block, unit, brand, area, price)
        if code and (code not in flats or flat < flats[code]):
            flats[code] = flat

    def match(a, b):
        (_, _, block, unit, brand, area, price), (_, _, block2, unit2, brand2, area2, price2) = a, b
        if unit and unit == unit2:
            return True
        if None in (block, block2, area, area2) or block != block2 or abs(area - area2) > 0.25:
            return False
        return (brand is not None and brand == brand2) or (None not in (price, price2) and 100 * abs(price - price2) <= 3 * max(price, price2))

    originals, found = [], set()
    for flat in sorted(flats.values(), key=lambda f: (f[0][0], f[1])):
        original = next((o for o in originals if match(flat, o)), None)
        if original is None:
            originals.append(flat)
        else:
            found.add((flat[1], original[1], bool(flat[3]) and flat[3] == original[3], flat[6], original[6]))
    return found


def found_repeats(spark, folder):
    rows = [tuple(r)[:5] for r in rule_checks.repeated_flats(spark, folder).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_flats_equal_one_pass_in_order(spark, scratch, seed):
    draw = random.Random(seed)
    rows = []
    for _ in range(700):
        row = list(listing(draw.choice([None, "", *(f"c{draw.randint(0, 300)}" for _ in range(30))]),
                           draw.choice([None, float("nan"), 0, -5, 970, 1000, draw.randint(900, 1300), draw.randint(900, 1300)]),
                           brand=draw.choice("ABCDE"), pkid=draw.choice(["", None, *(f"u{draw.randint(0, 300)}" for _ in range(3))])))
        row[4] = draw.choice([None, 1, 1, 1, 2, 3])
        row[11] = draw.choice([None, float("nan"), 20.0, 20.25, 20.5, round(draw.uniform(10, 24), 2), round(draw.uniform(10, 24), 2)])
        row[13] = draw.choice([None, "2024/01/01 00:00:00", f"2024-01-{draw.randint(1, 28):02d} 00:00:00"])
        rows.append(tuple(row))
    table = spark.createDataFrame(rows, schemas.LISTINGS)
    table.write.parquet(f"{scratch}/listings.parquet")
    expected = plain_repeats(table.collect())
    assert len(expected) > 80 and found_repeats(spark, scratch) == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repeated_flats_of_shared_tables(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    assert found_repeats(spark, folder) == plain_repeats(rule_checks._run(spark, folder, None, rule_checks._cfg()).population.collect())


def test_no_flats_no_repeats(spark, scratch):
    spark.createDataFrame([listing("", 900), listing(None, 900)], schemas.LISTINGS).write.parquet(f"{scratch}/listings.parquet")
    assert found_repeats(spark, scratch) == set()


def test_one_day_windows_equal_the_daily_bands(spark, data_dir):
    hits = rule_checks.rolling_band_hits(spark, f"{data_dir}/sf0.01", days=1)
    assert hits.count() > 0 and hits.where(F.col("by_window") != F.col("by_day")).count() == 0


def test_backtest_of_a_single_snapshot_has_no_cases(spark, scratch):
    spark.createDataFrame([listing("a", 900, pt=PT)], schemas.LISTINGS).write.parquet(f"{scratch}/listings.parquet")
    rows = rule_checks.rule_backtest(spark, scratch).collect()
    assert len(rows) == 18 and all(r.reported == r.others == 0 and r.lift is None for r in rows)
