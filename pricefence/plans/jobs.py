"""Runnable jobs: each reads the six tables under `tables_dir` and returns a DataFrame.

Every job takes `(spark, tables_dir)` plus keyword parameters.  Report jobs also take the
labels written into the report and a `rule` with its band parameters.  The run
date defaults to the newest snapshot in listings; the contact key defaults
to the run-time environment (see `pricefence.functions.crypto.resolve_key`);
written tables go under `output_dir`, by default a new folder of this run
under the session's shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefence.config import DEFAULT, LABELS, REPORT_HEADERS_ZH, REVIEW_FLAG_HEADERS_ZH, ReportLabels, RuleConfig
from pricefence.functions.crypto import contact_key_frame, decrypt_columns, resolve_key
from pricefence.functions.urls import listing_url
from pricefence.operators import detect, quality, review
from pricefence.operators.joins import join_null_safe
from pricefence.operators.quartiles import value_counts, quartiles_from_counts, W, X
from pricefence.plans import analysis
from pricefence.plans.rental import (
    AREA_BAND_COLUMNS, BRAND_BAND_COLUMNS, ENRICHED_COLUMNS, HIT_COLUMNS, PRICE, RuleRun, report_columns,
)
from pricefence.sources import csv as csvio
from pricefence.sources import schemas
from pricefence.sources.snapshot import Tables, latest_snapshot, snapshot_key
from pricefence.sources.storage import run_folder, write_snapshots

URL_PREFIX = DEFAULT.url_prefix


def _cfg(city: str | None = "110000", url_prefix: str = URL_PREFIX, rule: RuleConfig = DEFAULT, **extra) -> RuleConfig:
    return rule.with_(city=city, url_prefix=url_prefix, **extra)


def _run(spark: SparkSession, tables_dir: str, date: str | None, cfg: RuleConfig,
         key=None, needs_key: bool = False, labels: ReportLabels = LABELS) -> RuleRun:
    tables = Tables.load(spark, tables_dir)
    date = date or latest_snapshot(tables.listings)
    return RuleRun(spark, tables, date, cfg, resolve_key(key) if needs_key else None, labels)


def _out(spark: SparkSession, output_dir: str | None, job: str) -> str:
    return output_dir.rstrip("/") if output_dir else run_folder(spark, job)


# -- population and statistics ----------------------------------------------

def peer_population(spark, tables_dir, date=None, city="110000") -> DataFrame:
    """Listings rows of the snapshot that form the price peer population."""
    return _run(spark, tables_dir, date, _cfg(city)).population


def peer_quartiles(spark, tables_dir, date=None, city="110000") -> DataFrame:
    """Interpolated Q1 and Q3 of the population's prices per (city, district)."""
    run = _run(spark, tables_dir, date, _cfg(city))
    keys = ["pt", "hdic_city_id", "hdic_district_id"]
    counts = value_counts(run.population, keys, PRICE)
    sizes = counts.groupBy(*keys).agg(F.sum(F.when(F.col(X).isNotNull(), F.col(W)).otherwise(0))
                                      .cast("long").alias("price_count"))
    qs = quartiles_from_counts(counts, keys).drop("price_count", "house_number")
    return join_null_safe(sizes, qs, keys, "left").select(
        "hdic_city_id", "hdic_district_id", "price_count", "q1", "q3")


def brand_price_stats(spark, tables_dir, date=None, city="110000") -> DataFrame:
    """Count, mean, deviation, quartiles and fences per brand, before the width gate."""
    from pricefence.plans.rental import brand_price_stats as stats
    return stats(_run(spark, tables_dir, date, _cfg(city)).population).drop("pt")


def area_price_stats(spark, tables_dir, date=None, city="110000") -> DataFrame:
    """Count, mean, deviation, quartiles and fences per business circle, before the width gate."""
    from pricefence.plans.rental import area_price_stats as stats
    return stats(_run(spark, tables_dir, date, _cfg(city)).population).drop("pt")


def _bands_job(spark, tables_dir, date, city, output_dir, kind, quartiles="cdf") -> DataFrame:
    run = _run(spark, tables_dir, date, _cfg(city, quartiles=quartiles))
    bands = run.brand_bands if kind == "brand" else run.area_bands
    cols = BRAND_BAND_COLUMNS if kind == "brand" else AREA_BAND_COLUMNS
    table = write_snapshots(bands.select(*cols, "pt"), f"{_out(spark, output_dir, 'bands')}/{kind}_bands",
                            run.snapshot_pts)
    return table.select(*cols)


def brand_bands(spark, tables_dir, date=None, city="110000", output_dir=None) -> DataFrame:
    """Brand price bands wider than 300, written to a band table partitioned by pt."""
    return _bands_job(spark, tables_dir, date, city, output_dir, "brand")


def area_bands(spark, tables_dir, date=None, city="110000", output_dir=None) -> DataFrame:
    """Business-circle price bands wider than 300, written to a band table partitioned by pt."""
    return _bands_job(spark, tables_dir, date, city, output_dir, "area")


def approx_brand_bands(spark, tables_dir, date=None, city="110000") -> DataFrame:
    """Brand bands from sketch quartiles (rank error at most 1/10000 of the group)."""
    return _run(spark, tables_dir, date, _cfg(city, quartiles="approx")).brand_bands.select(*BRAND_BAND_COLUMNS)


def approx_area_bands(spark, tables_dir, date=None, city="110000") -> DataFrame:
    """Business-circle bands from sketch quartiles."""
    return _run(spark, tables_dir, date, _cfg(city, quartiles="approx")).area_bands.select(*AREA_BAND_COLUMNS)


def approx_strong_hits(spark, tables_dir, date=None, city="110000", url_prefix=URL_PREFIX) -> DataFrame:
    """Strong hits against bands from sketch quartiles."""
    return _run(spark, tables_dir, date, _cfg(city, url_prefix, quartiles="approx")).strong_hits


def band_parameter_sweep(spark, tables_dir, date=None, city="110000") -> DataFrame:
    """Bands and strong hits for k in {0.5, 1, 1.5} and minimum width in {0, 300, 600}."""
    return analysis.band_parameter_sweep(_run(spark, tables_dir, date, _cfg(city)))


# -- contacts -----------------------------------------------------------------

def _decrypted(spark, tables_dir, date, key) -> tuple[DataFrame, DataFrame]:
    tables = Tables.load(spark, tables_dir)
    date = date or latest_snapshot(tables.contacts)
    pt = snapshot_key(date)
    stored = tables.contacts.where(F.col("pt") == pt)
    keys = contact_key_frame(spark, resolve_key(key), [pt])
    return stored, decrypt_columns(stored, ["contact_name", "contact_number"], keys)


def decrypted_contacts(spark, tables_dir, date=None, key=None) -> DataFrame:
    """Every contacts row of the snapshot with name and phone decrypted (NULL when undecryptable)."""
    return _decrypted(spark, tables_dir, date, key)[1]


def _failures(stored: DataFrame, keys: DataFrame) -> DataFrame:
    both = decrypt_columns(
        stored.withColumn("_name", F.col("contact_name")).withColumn("_number", F.col("contact_number")),
        ["_name", "_number"], keys)
    items = F.explode(F.array(
        F.struct(F.lit("contact_name").alias("column_name"), F.col("contact_name").alias("ciphertext"),
                 F.col("_name").alias("plain")),
        F.struct(F.lit("contact_number").alias("column_name"), F.col("contact_number").alias("ciphertext"),
                 F.col("_number").alias("plain"))))
    return (both.select("house_code", "pt", items.alias("v"))
            .where(F.col("v.ciphertext").isNotNull() & F.col("v.plain").isNull())
            .select("house_code", "v.column_name", "v.ciphertext", "pt"))


def contact_decrypt_failures(spark, tables_dir, date=None, key=None, output_dir=None) -> DataFrame:
    """Stored contact values that cannot be decrypted, written next to the decrypted table."""
    tables = Tables.load(spark, tables_dir)
    date = date or latest_snapshot(tables.contacts)
    pt = snapshot_key(date)
    stored = tables.contacts.where(F.col("pt") == pt)
    keys = contact_key_frame(spark, resolve_key(key), [pt])
    out = _out(spark, output_dir, "contacts")
    write_snapshots(decrypt_columns(stored, ["contact_name", "contact_number"], keys),
                    f"{out}/decrypted_contacts", [pt])
    return write_snapshots(_failures(stored, keys), f"{out}/contact_decrypt_failures", [pt]).select(
        "house_code", "column_name", "ciphertext", "pt")


def listing_details(spark, tables_dir, date=None, city="110000", key=None) -> DataFrame:
    """Merchant, store, brand name and decrypted contact of every online candidate."""
    return _run(spark, tables_dir, date, _cfg(city), key, True).listing_details


# -- data quality ---------------------------------------------------------------

def listing_quality_profile(spark, tables_dir) -> DataFrame:
    """Per-snapshot row, repeat and missing-value counts of listings."""
    return quality.listing_quality_profile(Tables.load(spark, tables_dir).listings)


def duplicate_listing_rows(spark, tables_dir) -> DataFrame:
    """Listing rows delivered more than once, with their number of copies."""
    return quality.duplicate_rows(Tables.load(spark, tables_dir).listings)


def unit_integrity(spark, tables_dir, date=None, city="110000") -> DataFrame:
    """Candidate listings whose usable unit is missing or doubled."""
    return analysis.unit_integrity(_run(spark, tables_dir, date, _cfg(city)))


def lookup_key_duplicates(spark, tables_dir, date=None) -> DataFrame:
    """Join keys repeated within a lookup table of the snapshot."""
    tables = Tables.load(spark, tables_dir)
    date = date or latest_snapshot(tables.listings)
    t = tables.snapshot(snapshot_key(date))
    from pricefence.operators.enrich import eligible_contacts
    parts = [
        quality.key_duplicates(t.rent_units.where(F.col("state") == DEFAULT.usable_unit_state),
                               "rent_units", "rent_unit_code"),
        quality.key_duplicates(t.code_map, "code_map", "c_rent_unit_code"),
        quality.key_duplicates(t.businesses, "businesses", "id"),
        quality.key_duplicates(t.brands, "brands", "code"),
        quality.key_duplicates(eligible_contacts(t.contacts, DEFAULT), "contacts", "house_code"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- detection ------------------------------------------------------------------

def outlier_flags(spark, tables_dir, date=None, city="110000") -> DataFrame:
    """Every online candidate with its two bands and a three-valued flag per band."""
    return _run(spark, tables_dir, date, _cfg(city)).outlier_flags


def strong_hits(spark, tables_dir, date=None, city="110000", url_prefix=URL_PREFIX) -> DataFrame:
    """Online candidates outside both their brand band and their area band."""
    return _run(spark, tables_dir, date, _cfg(city, url_prefix)).strong_hits


def strong_hit_sides(spark, tables_dir, date=None, city="110000", url_prefix=URL_PREFIX) -> DataFrame:
    """Strong hits labelled 'low' or 'high' for each band."""
    hits = _run(spark, tables_dir, date, _cfg(city, url_prefix)).strong_hits
    p = F.col(PRICE)
    return hits.select(
        *HIT_COLUMNS,
        detect.side_label(p, F.col("low_price_brand_beijing"), F.col("high_price_brand_beijing")).alias("brand_side"),
        detect.side_label(p, F.col("low_price_bizcircle_beijing"),
                          F.col("high_price_bizcircle_beijing")).alias("area_side"))


def unit_checked_hits(spark, tables_dir, date=None, city="110000", url_prefix=URL_PREFIX) -> DataFrame:
    """Strong hits paired with each usable unit row of their pkid."""
    return _run(spark, tables_dir, date, _cfg(city, url_prefix)).unit_checked_hits


def listing_urls(spark, tables_dir, date=None, url_prefix=URL_PREFIX) -> DataFrame:
    """Consumer page link of every listing of the snapshot."""
    tables = Tables.load(spark, tables_dir)
    date = date or latest_snapshot(tables.listings)
    rows = tables.listings.where(F.col("pt") == snapshot_key(date))
    return rows.select("house_code", listing_url("house_code", url_prefix).alias("houseid_url"), "pt")


def band_coverage(spark, tables_dir, date=None, city="110000") -> DataFrame:
    """One-row funnel: candidates, with each band, with both, strong and unit-checked hits."""
    return analysis.band_coverage(_run(spark, tables_dir, date, _cfg(city)))


# -- enriched hits and reports ---------------------------------------------------------

def enriched_strong_hits(spark, tables_dir, date=None, city="110000", url_prefix=URL_PREFIX, key=None,
                         output_dir=None) -> DataFrame:
    """The daily query: strong hits with a usable unit, enriched, in 27 columns.

    Written as a table partitioned by pt; re-running a date replaces it.
    """
    run = _run(spark, tables_dir, date, _cfg(city, url_prefix), key, True)
    path = f"{_out(spark, output_dir, 'enriched_hits')}/enriched_strong_hits"
    return write_snapshots(run.enriched_strong_hits, path, run.snapshot_pts).select(*ENRICHED_COLUMNS)


def fence_ratios(spark, tables_dir, date=None, city="110000", url_prefix=URL_PREFIX, key=None) -> DataFrame:
    """Enriched strong hits with the price over each of the four fences."""
    return _run(spark, tables_dir, date, _cfg(city, url_prefix), key, True).fence_ratios


def severe_low_hits(spark, tables_dir, date=None, city="110000", url_prefix=URL_PREFIX, key=None) -> DataFrame:
    """Fence-ratio rows below 80 percent of both lower fences."""
    return _run(spark, tables_dir, date, _cfg(city, url_prefix), key, True).severe_hits


def negative_fence_hits(spark, tables_dir, date=None, city="110000", url_prefix=URL_PREFIX,
                        key=None) -> DataFrame:
    """Low-price rows with a lower fence at or below zero."""
    low = _run(spark, tables_dir, date, _cfg(city, url_prefix), key, True).low_hits
    return low.where((F.col("low_price_brand_beijing") <= 0) | (F.col("low_price_bizcircle_beijing") <= 0)) \
        .select("house_code", "app_source_pkid", PRICE, "low_price_brand_beijing", "low_price_bizcircle_beijing",
                "price_low_brand_bili", "price_low_bizcircle_bili", "pt")


def low_price_report(spark, tables_dir, date=None, city="110000", url_prefix=URL_PREFIX, key=None,
                     output_dir=None,
                     labels=LABELS, rule=DEFAULT) -> DataFrame:
    """The flagship daily report: enriched hits below both lower fences, 25 columns.

    Also writes the report as one CSV file with the Chinese headers under
    `output_dir/date=<yyyyMMdd>/`, named from its row count and date.
    """
    run = _run(spark, tables_dir, date, _cfg(city, url_prefix, rule), key, True, labels)
    report = run.low_price_report()
    dates = [pt[:8] for pt in run.snapshot_pts]
    csvio.write_report_files(report, _out(spark, output_dir, "report"), REPORT_HEADERS_ZH, dates, labels.file)
    return report


def high_price_report(spark, tables_dir, date=None, city="110000", url_prefix=URL_PREFIX, key=None,
                      labels=LABELS, rule=DEFAULT) -> DataFrame:
    """Companion report: enriched hits above both upper fences."""
    return _run(spark, tables_dir, date, _cfg(city, url_prefix, rule), key, True, labels).high_price_report()


def positive_fence_low_report(spark, tables_dir, date=None, city="110000", url_prefix=URL_PREFIX,
                              key=None,
                              labels=LABELS, rule=DEFAULT) -> DataFrame:
    """Low-price report restricted to rows whose two lower fences are positive."""
    cfg = _cfg(city, url_prefix, rule, positive_fences_only=True)
    return _run(spark, tables_dir, date, cfg, key, True, labels).low_price_report()


def low_hits_by_merchant(spark, tables_dir, date=None, city="110000", url_prefix=URL_PREFIX,
                         key=None) -> DataFrame:
    """Low-price report rows, listings and severe rows per merchant."""
    run = _run(spark, tables_dir, date, _cfg(city, url_prefix), key, True)
    return analysis.low_hits_by(run, ["business_id"], True)


def low_hits_by_store(spark, tables_dir, date=None, city="110000", url_prefix=URL_PREFIX,
                      key=None) -> DataFrame:
    """Low-price report rows and listings per (merchant, store)."""
    run = _run(spark, tables_dir, date, _cfg(city, url_prefix), key, True)
    return analysis.low_hits_by(run, ["business_id", "apartment_code"], False)


def hit_counts_by_brand(spark, tables_dir, date=None, city="110000", key=None) -> DataFrame:
    """Per-brand funnel from population to low-price rows."""
    run = _run(spark, tables_dir, date, _cfg(city), key, True)
    return analysis.hit_funnel(run, ["hdic_city_id", "app_source_brand"])


def hit_counts_by_area(spark, tables_dir, date=None, city="110000", key=None) -> DataFrame:
    """Per-business-circle funnel from population to low-price rows."""
    run = _run(spark, tables_dir, date, _cfg(city), key, True)
    return analysis.hit_funnel(run, ["hdic_city_id", "hdic_bizcircle_id"])


# -- samples and review -------------------------------------------------------------

def review_sample(spark, tables_dir, date=None, city="110000", url_prefix=URL_PREFIX, key=None,
                  n=80, seed=42,
                  labels=LABELS, rule=DEFAULT) -> DataFrame:
    """Exactly min(n, rows) low-price report rows drawn under a seed, flagged as sampled."""
    report = _run(spark, tables_dir, date, _cfg(city, url_prefix, rule), key, True, labels).low_price_report()
    picked = review.seeded_sample(report, n, seed)
    flagged = picked.withColumn("in_sample", F.lit(1)).withColumn("is_severe", F.lit(0))
    return report_flags_columns(flagged)


def report_flags_columns(df: DataFrame) -> DataFrame:
    names = [f.name for f in schemas.REVIEW.fields]
    return df.select(*[F.col(n).cast(schemas.REVIEW[n].dataType) for n in names])


def review_set(spark, tables_dir, date=None, city="110000", url_prefix=URL_PREFIX, key=None, n=80,
               seed=42, output_dir=None,
               labels=LABELS, rule=DEFAULT) -> DataFrame:
    """Seeded sample of the report merged with every severe row, with both flags.

    Also written as a CSV with the Chinese headers and the two flag headers.
    """
    run = _run(spark, tables_dir, date, _cfg(city, url_prefix, rule), key, True, labels)
    rows = review.with_row_identity(run.low_price_report())
    sample = review.seeded_sample(rows, n, seed)
    severe = detect.below_ratio(run.cfg.severe_ratio, "area_low_ratio", "brand_low_ratio")
    merged = report_flags_columns(review.review_flags(rows, sample, severe, n))
    headers = list(REPORT_HEADERS_ZH[:22]) + list(REVIEW_FLAG_HEADERS_ZH) + list(REPORT_HEADERS_ZH[22:])
    out = _out(spark, output_dir, "review")
    dates = [pt[:8] for pt in run.snapshot_pts]
    csvio.write_report_files(merged, out, headers, dates, labels.file)
    return csvio.read_report_files(spark, out, schemas.REVIEW, headers, dates)


def spot_check_sample(spark, tables_dir, date=None, city="110000", url_prefix=URL_PREFIX, key=None,
                      n=100, seed=42) -> DataFrame:
    """A seeded sample of n enriched strong hits, high and low alike."""
    hits = _run(spark, tables_dir, date, _cfg(city, url_prefix), key, True).enriched_strong_hits
    return review.seeded_sample(hits, n, seed).select(*ENRICHED_COLUMNS)


# -- exports ---------------------------------------------------------------------------

def hits_csv_roundtrip(spark, tables_dir, date=None, city="110000", url_prefix=URL_PREFIX, key=None,
                       output_dir=None) -> DataFrame:
    """Exports the enriched hits as text with a header and reads them back with the declared schema."""
    run = _run(spark, tables_dir, date, _cfg(city, url_prefix), key, True)
    path = f"{_out(spark, output_dir, 'hits_export')}/hits/run={uuid.uuid4().hex}"
    csvio.export_hits(run.enriched_strong_hits, path)
    return csvio.read_hits(spark, path, schemas.ENRICHED_HITS)


def daily_report_run(spark, tables_dir, date=None, city="110000", url_prefix=URL_PREFIX, key=None,
                     output_dir=None,
                     labels=LABELS, rule=DEFAULT) -> DataFrame:
    """The daily entry point: export hits, read back, write the report, return its manifest."""
    run = _run(spark, tables_dir, date, _cfg(city, url_prefix, rule), key, True, labels)
    out = _out(spark, output_dir, "daily")
    date = run.snapshot_pts[0][:8]
    export = f"{out}/hits/date={date}/run={uuid.uuid4().hex}"
    csvio.export_hits(run.enriched_strong_hits, export)
    back = csvio.read_hits(spark, export, schemas.ENRICHED_HITS)
    low = detect.low_price_hits(detect.fence_ratios(back), run.cfg.low_ratio)
    city_column = "hdic_city_id" if run.cfg.city is None else None
    csvio.write_report_files(report_columns(low, run.labels, city_column), f"{out}/report", REPORT_HEADERS_ZH,
                             [date], labels.file)
    written = csvio.read_report_files(spark, f"{out}/report", schemas.REPORT, REPORT_HEADERS_ZH, [date])
    return csvio.report_manifest(written, date, labels.file)


def merchant_low_share(spark, tables_dir, date=None, city="110000", url_prefix=URL_PREFIX, key=None) -> DataFrame:
    """Share of each merchant's online candidate listings that are in the low-price report."""
    return analysis.merchant_low_share(_run(spark, tables_dir, date, _cfg(city, url_prefix), key, True))


def bait_price_listings(spark, tables_dir, date=None, city="110000") -> DataFrame:
    """Online listings at bait or placeholder prices, to keep them apart from genuine low prices."""
    return analysis.bait_price_listings(_run(spark, tables_dir, date, _cfg(city)))


def band_group_sizes(spark, tables_dir, date=None, city="110000") -> DataFrame:
    """Every band of the snapshot with its group's rows and usable prices.

    A band drawn from a handful of prices is weak evidence for a hit; this
    lists each band's support so reviewers can weigh its hits.
    """
    run = _run(spark, tables_dir, date, _cfg(city))
    bands, _ = run._bands
    return bands.select("pt", F.col("group_kind").alias("band_kind"), "hdic_city_id", "group_code",
                        "house_number", "price_count", "low", "high")
