"""Snapshot scans (one day's partition of each table) and date helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefence.sources import schemas


def snapshot_key(date: str) -> str:
    """Run date `yyyyMMdd` to its partition value `yyyyMMdd000000`."""
    date = str(date)
    if len(date) != 8 or not date.isdigit():
        raise ValueError(f"run date must be yyyyMMdd, got {date!r}")
    return date + "000000"


def snapshot_date(pt: Column | str) -> Column:
    """Partition value to its run date: the first eight characters."""
    c = F.col(pt) if isinstance(pt, str) else pt
    return F.substring(c, 1, 8)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table with its declared schema (Parquet, one folder or file per table)."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(table_path(root, name))


def snapshot_scan(df: DataFrame, pts: str | Iterable[str] | None) -> DataFrame:
    """Rows of the given partition value(s); None keeps every snapshot.

    The equality on `pt` reaches the scan as a partition or pushed filter.
    """
    if pts is None:
        return df
    if isinstance(pts, str):
        return df.where(F.col("pt") == pts)
    return df.where(F.col("pt").isin(list(pts)))


class Tables:
    """The six inputs of the job, as lazy DataFrames; each table is opened when first used."""

    listings: DataFrame
    rent_units: DataFrame
    code_map: DataFrame
    businesses: DataFrame
    brands: DataFrame
    contacts: DataFrame

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]) -> None:
        self._tables = tables

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.INPUTS:
            raise AttributeError(name)
        table = self._tables[name]
        if callable(table):
            table = self._tables[name] = table()
        return table

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Tables":
        return cls(**{name: partial(read_table, spark, root, name) for name in schemas.INPUTS})

    def with_listings(self, listings: DataFrame) -> "Tables":
        return Tables(**self._tables | {"listings": listings})

    def snapshot(self, pts: str | Iterable[str] | None) -> "Tables":
        """Every table restricted to the given partition value(s)."""
        if pts is not None and not isinstance(pts, str):
            pts = list(pts)
        return Tables(**{name: lambda name=name: snapshot_scan(getattr(self, name), pts) for name in schemas.INPUTS})


def latest_snapshot(table: DataFrame) -> str:
    """Run date of a table's newest snapshot (one scalar, from min/max statistics)."""
    row = table.agg(F.max("pt").alias("pt")).first()
    if row is None or row["pt"] is None:
        raise ValueError("the table has no snapshot")
    return str(row["pt"])[:8]


def snapshot_keys(listings: DataFrame) -> list[str]:
    """Every partition value present in listings, ascending.

    One row per snapshot day, so the list stays small however large the table.
    """
    return [r["pt"] for r in listings.select("pt").distinct().orderBy("pt").collect()]
