"""The rental configuration of the price-band rule, as one staged Spark plan.

`RuleRun` builds every stage of the daily job for one or more snapshots:

population -> bands (brand, area) -> candidates with flags -> strong hits
-> hits with a usable unit -> enriched hits -> fence ratios -> reports.

Group keys and join keys always include `pt`, so the same plan serves one
date or a whole backfill.  Small stages (bands, hits) are checkpointed once
and counted; the counts decide whether they are broadcast or used to reduce
a large lookup table before its join.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefence.config import DEFAULT, LABELS, ReportLabels, RuleConfig
from pricefence.functions.crypto import contact_key_frame, decrypt_columns
from pricefence.functions.urls import listing_url
from pricefence.operators import detect, enrich
from pricefence.operators.bands import GROUP_CODE, GROUP_KIND, grouped_bands, price_stats, rename_band
from pricefence.operators.joins import join_small
from pricefence.sources import schemas
from pricefence.sources.snapshot import Tables, snapshot_key, snapshot_keys
from pricefence.sources.storage import materialize

PRICE = "rent_price_listing"
BRAND_KEYS = ["pt", "hdic_city_id", "app_source_brand"]
AREA_KEYS = ["pt", "hdic_city_id", "hdic_bizcircle_id"]
# Kinds of peer groups and the column that names each group.
PEERS = {"brand": "app_source_brand", "area": "hdic_bizcircle_id"}

FLAG_COLUMNS = [
    "house_code", "hdic_city_id", "hdic_bizcircle_id", "app_source_brand", "app_source_pkid",
    "rent_price_listing", "pt", "house_number_brand_beijing", "low_price_brand_beijing",
    "high_price_brand_beijing", "house_number_bizcircle_beijing", "low_price_bizcircle_beijing",
    "high_price_bizcircle_beijing", "brand_outlier", "area_outlier",
]
HIT_COLUMNS = [
    "houseid_url", "house_code", "hdic_city_id", "hdic_district_id", "hdic_bizcircle_id",
    "hdic_resblock_id", "app_source_brand", "rent_area", "rent_price_listing", "app_plat_ctime",
    "app_plat_mtime", "app_source_pkid", "pt", "house_number_brand_beijing",
    "house_number_bizcircle_beijing", "high_price_brand_beijing", "high_price_bizcircle_beijing",
    "low_price_brand_beijing", "low_price_bizcircle_beijing",
]
ENRICHED_COLUMNS = [f.name for f in schemas.ENRICHED_HITS.fields]
RATIO_COLUMNS = ENRICHED_COLUMNS + list(detect.RATIO_COLUMNS)
DETAIL_COLUMNS = [
    "house_code", "app_source_pkid", "app_source_brand", "business_id", "apartment_code",
    "full_name", "main_contacts_name", "brand_name", "contact_name", "contact_number", "pt",
]
BRAND_BAND_COLUMNS = ["hdic_city_id", "app_source_brand", "house_number_brand_beijing", "q1", "q3",
                      "low_price_brand_beijing", "high_price_brand_beijing"]
AREA_BAND_COLUMNS = ["hdic_city_id", "hdic_bizcircle_id", "house_number_bizcircle_beijing", "q1", "q3",
                     "low_price_bizcircle_beijing", "high_price_bizcircle_beijing"]


def peer_population(listings: DataFrame, cfg: RuleConfig = DEFAULT) -> DataFrame:
    """Ordinary, third-party, non-crawled listings of the city and rental type; status is not tested.

    Codes compare exactly; a NULL brand or source leaves the population.
    """
    city = (F.col("hdic_city_id") == F.lit(cfg.city)) if cfg.city is not None \
        else F.col("hdic_city_id").isNotNull()
    rent_type = (F.col("rent_type") == F.lit(cfg.rent_type)) if cfg.rent_type is not None \
        else F.col("rent_type").isNotNull()
    scoped = listings.where((F.col("house_type") == F.lit(cfg.house_type)) & city & rent_type)
    return detect.exclude_sources(scoped, cfg.excluded_brands, cfg.excluded_sources)


def online_candidates(population: DataFrame, cfg: RuleConfig = DEFAULT) -> DataFrame:
    return population.where(F.col("house_status") == F.lit(cfg.online_status))


def brand_price_stats(population: DataFrame, cfg: RuleConfig = DEFAULT) -> DataFrame:
    return price_stats(population, BRAND_KEYS, PRICE, cfg.k)


def area_price_stats(population: DataFrame, cfg: RuleConfig = DEFAULT) -> DataFrame:
    return price_stats(population, AREA_KEYS, PRICE, cfg.k)


def attach_groups(rows: DataFrame, groups: DataFrame, n: int, limit: int, columns: Iterable[str],
                  also: Iterable[str] = ()) -> DataFrame:
    """`rows` with `<kind>_<column>` of their brand and business circle, NULL where `groups` has none.

    `groups` is keyed by group_kind, pt, city, group_code and the columns in `also`; `n` is its counted size.
    """
    common = ["pt", "hdic_city_id", *also]
    for kind, key in PEERS.items():
        side = groups.where((F.col(GROUP_KIND) == kind) & F.col(GROUP_CODE).isNotNull()).select(
            *common, F.col(GROUP_CODE).cast(rows.schema[key].dataType).alias(key),
            *(F.col(c).alias(f"{kind}_{c}") for c in columns))
        rows = join_small(rows, side, n, limit, [*common, key], "left")
    return rows


def report_columns(df: DataFrame, labels: ReportLabels = LABELS, city: str | None = None,
                   flags: bool = False, rental_type: str | None = None, keep: Iterable[str] = ()) -> DataFrame:
    """Maps fence-ratio rows to the 25 report columns (and the two review flags).

    `city` and `rental_type` name columns that hold these labels; otherwise they come from `labels`.
    Columns in `keep` follow the others.
    """
    city_col = F.lit(labels.city) if city is None else F.col(city)
    type_col = F.lit(labels.rental_type) if rental_type is None else F.col(rental_type)
    cols = [
        city_col.cast("string").alias("city"), type_col.alias("rental_type"),
        F.col("houseid_url").alias("listing_url"), F.col("rent_unit_code").alias("unit_id"),
        F.col("full_name").alias("merchant"), F.col("brand_name").alias("brand"),
        F.col("apartment_code").alias("store_id"), F.col("main_contacts_name").alias("manager"),
        F.col("contact_name").alias("contact"), F.col("contact_number").alias("phone"),
        F.col("rent_area").alias("floor_area"), F.col("rent_price_listing").alias("price"),
        F.col("low_price_bizcircle_beijing").alias("area_low"),
        F.col("high_price_bizcircle_beijing").alias("area_high"),
        F.col("low_price_brand_beijing").alias("brand_low"),
        F.col("high_price_brand_beijing").alias("brand_high"),
        F.col("price_low_bizcircle_bili").alias("area_low_ratio"),
        F.col("price_high_bizcircle_bili").alias("area_high_ratio"),
        F.col("price_low_brand_bili").alias("brand_low_ratio"),
        F.col("price_high_brand_bili").alias("brand_high_ratio"),
        F.col("house_number_bizcircle_beijing").alias("area_count"),
        F.col("house_number_brand_beijing").alias("brand_count"),
    ]
    if flags:
        cols += [F.col("in_sample").cast("int").alias("in_sample"), F.col("is_severe").cast("int").alias("is_severe")]
    cols += [F.col("app_plat_ctime").alias("listed_at"), F.col("app_plat_mtime").alias("modified_at"), F.col("pt"), *keep]
    return df.select(*cols)


class RuleRun:
    """All stages of the rule for the given snapshots, each computed at most once.

    `dates` is one run date (yyyyMMdd), a list of them, or None for every
    snapshot in listings.  `key` is the contact key, needed only by the
    stages that decrypt.
    """

    def __init__(self, spark: SparkSession, tables: Tables, dates: str | Iterable[str] | None = None,
                 cfg: RuleConfig = DEFAULT, key: str | bytes | None = None,
                 labels: ReportLabels = LABELS):
        self.spark = spark
        self.cfg = cfg
        self.labels = labels
        self._key = key
        if dates is None:
            self.pts = None
        elif isinstance(dates, str):
            self.pts = [snapshot_key(dates)]
        else:
            self.pts = [snapshot_key(d) for d in dates]
        self.tables = tables.snapshot(self.pts)

    # -- scope -------------------------------------------------------------
    @cached_property
    def snapshot_pts(self) -> list[str]:
        return self.pts if self.pts is not None else snapshot_keys(self.tables.listings)

    @cached_property
    def population(self) -> DataFrame:
        return peer_population(self.tables.listings, self.cfg)

    @cached_property
    def candidates(self) -> DataFrame:
        return online_candidates(self.population, self.cfg)

    # -- bands -------------------------------------------------------------
    @cached_property
    def _bands(self) -> tuple[DataFrame, int]:
        """Brand and area bands from one pass over the population, stored once."""
        cfg = self.cfg
        long = grouped_bands(self.population, ["pt", "hdic_city_id"],
                             {"brand": "app_source_brand", "area": "hdic_bizcircle_id"}, PRICE,
                             cfg.k, cfg.min_width, cfg.quartiles, cfg.approx_accuracy)
        return materialize(long, "bands")

    @cached_property
    def _brand_bands(self) -> tuple[DataFrame, int]:
        long, rows = self._bands
        b = long.where(F.col(GROUP_KIND) == "brand").select(
            "pt", "hdic_city_id", F.col(GROUP_CODE).alias("app_source_brand"), "house_number", "q1", "q3",
            "low", "high")
        return rename_band(b, "brand"), rows

    @cached_property
    def _area_bands(self) -> tuple[DataFrame, int]:
        long, rows = self._bands
        a = long.where(F.col(GROUP_KIND) == "area").select(
            "pt", "hdic_city_id", F.col(GROUP_CODE).cast("long").alias("hdic_bizcircle_id"), "house_number",
            "q1", "q3", "low", "high")
        return rename_band(a, "bizcircle"), rows

    @property
    def brand_bands(self) -> DataFrame:
        return self._brand_bands[0]

    @property
    def area_bands(self) -> DataFrame:
        return self._area_bands[0]

    def attach_bands(self, df: DataFrame, how: str) -> DataFrame:
        """`df` with its brand and area band and a three-valued flag for each."""
        b, b_rows = self._brand_bands
        a, a_rows = self._area_bands
        limit = self.cfg.broadcast_rows
        out = detect.attach_band(df, b, BRAND_KEYS, ["house_number_brand_beijing", "low_price_brand_beijing",
                                                     "high_price_brand_beijing"], b_rows, limit, how)
        out = detect.attach_band(out, a, AREA_KEYS, ["house_number_bizcircle_beijing",
                                                     "low_price_bizcircle_beijing",
                                                     "high_price_bizcircle_beijing"], a_rows, limit, how)
        return detect.flag_outliers(out, PRICE, ["brand", "bizcircle"])

    # -- detection ---------------------------------------------------------
    @cached_property
    def flagged_candidates(self) -> DataFrame:
        """Every candidate, all its columns kept, with both bands and flags."""
        return self.attach_bands(self.candidates, "left")

    @cached_property
    def outlier_flags(self) -> DataFrame:
        """Every candidate with both bands (left joins) and a three-valued flag per band."""
        return self.flagged_candidates.select(*FLAG_COLUMNS)

    @cached_property
    def strong_hits(self) -> DataFrame:
        """Candidates outside both bands; inner band joins give the same rows as left joins."""
        hits = detect.strong_hits_filter(self.attach_bands(self.candidates, "inner"))
        return hits.withColumn("houseid_url", listing_url("house_code", self.cfg.url_prefix)).select(*HIT_COLUMNS)

    @cached_property
    def _hits(self) -> tuple[DataFrame, int]:
        return materialize(self.strong_hits, "strong_hits")

    @cached_property
    def _unit_checked(self) -> tuple[DataFrame, int]:
        hits, rows = self._hits
        out = enrich.require_valid_unit(hits, self.tables.rent_units, self.cfg.usable_unit_state,
                                        rows, self.cfg.broadcast_rows)
        return materialize(out.select(*HIT_COLUMNS, "rent_unit_code"), "unit_checked_hits")

    @property
    def stored_hits(self) -> DataFrame:
        """The strong hits as stored once for this run (same rows as `strong_hits`)."""
        return self._hits[0]

    @property
    def unit_checked_hits(self) -> DataFrame:
        return self._unit_checked[0]

    # -- enrichment --------------------------------------------------------
    def key_frame(self) -> DataFrame:
        if self._key is None:
            raise ValueError("this stage decrypts contacts and needs the contact key")
        return contact_key_frame(self.spark, self._key, self.snapshot_pts)

    def enrich(self, rows: DataFrame, rows_count: int | None) -> DataFrame:
        """Store, merchant, brand name and encrypted contact for `rows`."""
        limit = self.cfg.broadcast_rows
        t = self.tables
        out = enrich.attach_store(rows, t.code_map, rows_count, limit)
        out = enrich.attach_merchant(out, t.businesses, None, limit)
        out = enrich.attach_brand_name(out, t.brands)
        return enrich.attach_contact(out, t.contacts, self.cfg, rows_count, limit)

    def decrypted(self, rows: DataFrame) -> DataFrame:
        """`rows` with readable contacts, which no stage table holds."""
        return decrypt_columns(rows, ["contact_name", "contact_number"], self.key_frame())

    @cached_property
    def _enriched(self) -> tuple[DataFrame, int]:
        hits, rows = self._unit_checked
        return materialize(self.enrich(hits, rows).select(*ENRICHED_COLUMNS), "enriched_strong_hits")

    @property
    def enriched_strong_hits(self) -> DataFrame:
        return self.decrypted(self._enriched[0])

    @cached_property
    def listing_details(self) -> DataFrame:
        """Every candidate enriched, hit or not (no band or unit test)."""
        return self.decrypted(self.enrich(self.candidates, None)).select(*DETAIL_COLUMNS)

    @cached_property
    def fence_ratios(self) -> DataFrame:
        return detect.fence_ratios(self.enriched_strong_hits).select(*RATIO_COLUMNS)

    @cached_property
    def low_hits(self) -> DataFrame:
        """Fence-ratio rows below both lower fences: the rows behind the report."""
        low = detect.low_price_hits(self.fence_ratios, self.cfg.low_ratio)
        return detect.positive_fences(low) if self.cfg.positive_fences_only else low

    @cached_property
    def severe_hits(self) -> DataFrame:
        return detect.severe_low_hits(self.fence_ratios, self.cfg.severe_ratio)

    @property
    def _city_column(self) -> str | None:
        """With no single city, the report's city column holds each row's city code."""
        return "hdic_city_id" if self.cfg.city is None else None

    def low_price_report(self, city_column: str | None = None) -> DataFrame:
        return report_columns(self.low_hits, self.labels, city_column or self._city_column)

    def high_price_report(self) -> DataFrame:
        return report_columns(detect.high_price_hits(self.fence_ratios, 1.0), self.labels, self._city_column)
