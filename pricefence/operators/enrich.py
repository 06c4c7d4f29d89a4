"""Enrichment of hits with unit, store, merchant, brand name and contact.

Every join carries the snapshot `pt` as well as the code, so several
snapshots can flow through one plan without mixing.  Lookups are left joins
that keep every row and multiply on repeated keys.  When the probing side is
small and counted (the day's hits), each large lookup table is first reduced
map-side by a broadcast of the probe's distinct keys, so it is never shuffled
whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefence.config import RuleConfig
from pricefence.operators.detect import exclude_sources


def valid_units(rent_units: DataFrame, state: int = 2) -> DataFrame:
    """(pt, rent_unit_code) of units in the usable state; NULL codes never match."""
    return (rent_units.where((F.col("state") == F.lit(state)) & F.col("rent_unit_code").isNotNull())
            .select("pt", "rent_unit_code"))


def _probe_keys(probe: DataFrame, probe_key: str) -> DataFrame:
    return (probe.where(F.col(probe_key).isNotNull())
            .select(F.col("pt").alias("_ppt"), F.col(probe_key).alias("_pkey")).distinct())


def reduce_lookup(lookup: DataFrame, lookup_key: str, probe: DataFrame, probe_key: str,
                  probe_rows: int | None, limit: int) -> DataFrame:
    """Lookup rows whose (pt, key) occurs in the probe, filtered map-side when the probe is small."""
    if probe_rows is None or probe_rows > limit:
        return lookup
    keys = _probe_keys(probe, probe_key)
    cond = (lookup["pt"] == keys["_ppt"]) & (lookup[lookup_key] == keys["_pkey"])
    return lookup.join(F.broadcast(keys), cond, "left_semi")


def attach_lookup(df: DataFrame, lookup: DataFrame, df_key: str, lookup_key: str,
                  cols: dict[str, str], how: str = "left", probe_rows: int | None = None,
                  limit: int = 0) -> DataFrame:
    """Adds `cols` (output name -> lookup column) from rows with the same pt and key."""
    lk = reduce_lookup(lookup, lookup_key, df, df_key, probe_rows, limit)
    lk = lk.select(F.col("pt").alias("_lpt"), F.col(lookup_key).alias("_lkey"),
                   *[F.col(src).alias(dst) for dst, src in cols.items()])
    cond = (F.col("pt") == F.col("_lpt")) & (F.col(df_key) == F.col("_lkey"))
    return df.join(lk, cond, how).drop("_lpt", "_lkey")


def require_valid_unit(hits: DataFrame, rent_units: DataFrame, state: int = 2,
                       probe_rows: int | None = None, limit: int = 0) -> DataFrame:
    """One row per hit and matching usable unit row (inner join, not a semi join)."""
    units = valid_units(rent_units, state)
    return attach_lookup(hits, units.withColumn("_code", F.col("rent_unit_code")), "app_source_pkid",
                         "_code", {"rent_unit_code": "rent_unit_code"}, "inner", probe_rows, limit)


def attach_store(df: DataFrame, code_map: DataFrame, probe_rows=None, limit=0) -> DataFrame:
    return attach_lookup(df, code_map, "house_code", "c_rent_unit_code",
                         {"business_id": "business_id", "apartment_code": "b_house_or_apartment_code"},
                         "left", probe_rows, limit)


def attach_merchant(df: DataFrame, businesses: DataFrame, probe_rows=None, limit=0) -> DataFrame:
    return attach_lookup(df, businesses, "business_id", "id",
                         {"full_name": "full_name", "main_contacts_name": "main_contacts_name"},
                         "left", probe_rows, limit)


def attach_brand_name(df: DataFrame, brands: DataFrame) -> DataFrame:
    """Brand names: the brands table is small and its file size lets the planner broadcast it."""
    return attach_lookup(df, brands, "app_source_brand", "code", {"brand_name": "name"}, "left")


def eligible_contacts(contacts: DataFrame, cfg: RuleConfig) -> DataFrame:
    """Contacts whose own brand and source pass the job's exclusions (NULLs fail)."""
    return exclude_sources(contacts, cfg.excluded_brands, cfg.excluded_sources)


def attach_contact(df: DataFrame, contacts: DataFrame, cfg: RuleConfig, probe_rows=None, limit=0) -> DataFrame:
    """Adds contact name and number as they are stored, encrypted."""
    return attach_lookup(df, eligible_contacts(contacts, cfg), "house_code", "house_code",
                         {"contact_name": "contact_name", "contact_number": "contact_number"},
                         "left", probe_rows, limit)
