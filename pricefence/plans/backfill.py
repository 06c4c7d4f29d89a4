"""Jobs over every snapshot: backfill, band history and drift, hit history and changes, all cities.

All snapshots go through one plan (every group and join key carries `pt`),
so a backfill costs one scan and one set of shuffles, not one per day.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefence.config import DEFAULT, LABELS, REPORT_HEADERS_ZH, ReportLabels, RuleConfig
from pricefence.operators import history
from pricefence.plans.jobs import URL_PREFIX, _cfg, _out
from pricefence.plans.rental import ENRICHED_COLUMNS, RuleRun
from pricefence.functions.crypto import resolve_key
from pricefence.sources import csv as csvio
from pricefence.sources import schemas, storage
from pricefence.sources.storage import write_snapshots
from pricefence.sources.snapshot import Tables, latest_snapshot, snapshot_keys


def _all_dates(tables: Tables) -> list[str]:
    return [pt[:8] for pt in snapshot_keys(tables.listings)]


def settings_folder(out: str, cfg: RuleConfig, labels: ReportLabels = LABELS) -> str:
    """A folder of `out` for one set of parameters, so a restart only continues a run like itself."""
    return f"{out}/settings={hashlib.sha256(repr((cfg, labels)).encode()).hexdigest()[:12]}"


def report_backfill(spark: SparkSession, tables_dir: str, city="110000", url_prefix=URL_PREFIX, key=None,
                    output_dir=None, labels=LABELS, rule=DEFAULT, dates_per_group=31) -> DataFrame:
    """Low-price report of every snapshot date, one CSV file per date, restartable.

    Runs with other parameters keep their files apart.  Dates whose file is
    already named are skipped.  The rest are computed in groups, each in one
    plan and complete before the next begins, and replace what a stop has left.
    """
    tables = Tables.load(spark, tables_dir)
    cfg = _cfg(city, url_prefix, rule)
    out = settings_folder(_out(spark, output_dir, "backfill"), cfg, labels)
    dates = _all_dates(tables)
    done = csvio.completed_report_dates(spark, out)
    pending = [d for d in dates if d not in done]
    for i in range(0, len(pending), dates_per_group):
        group = pending[i:i + dates_per_group]
        run = RuleRun(spark, tables, group, cfg, resolve_key(key), labels)
        csvio.write_report_files(run.low_price_report(), out, REPORT_HEADERS_ZH, group, labels.file)
    return csvio.read_report_files(spark, out, schemas.REPORT, REPORT_HEADERS_ZH, dates)


def band_history(spark: SparkSession, tables_dir: str, city="110000", output_dir=None) -> DataFrame:
    """Brand and area bands of every snapshot in one long table partitioned by pt."""
    tables = Tables.load(spark, tables_dir)
    run = RuleRun(spark, tables, None, _cfg(city))
    long = history.stack_bands(run.brand_bands, run.area_bands)
    cols = ["pt", "band_kind", "hdic_city_id", "group_code", "house_number", "q1", "q3", "low", "high"]
    table = write_snapshots(long.select(*cols[1:], "pt"), f"{_out(spark, output_dir, 'band_history')}/bands",
                            run.snapshot_pts)
    return table.select(*cols)


def band_drift(spark: SparkSession, tables_dir: str, city="110000", output_dir=None) -> DataFrame:
    """Fence moves since the previous snapshot for groups banded on both days."""
    return history.band_drift(band_history(spark, tables_dir, city, output_dir))


def _low_hits_all(spark, tables, dates, city, url_prefix, key) -> DataFrame:
    run = RuleRun(spark, tables, dates, _cfg(city, url_prefix), resolve_key(key), LABELS)
    return run.low_hits


def hit_changes(spark: SparkSession, tables_dir: str, city="110000", url_prefix=URL_PREFIX, key=None) -> DataFrame:
    """For each snapshot after the first: codes new, persisting or resolved versus the one before."""
    tables = Tables.load(spark, tables_dir)
    low = _low_hits_all(spark, tables, None, city, url_prefix, key)
    return history.hit_changes(low, tables.listings.select("pt"))


def _complete_days(spark: SparkSession, root: str) -> dict[str, str]:
    """{pt: folder of its first complete attempt}; attempts without a success marker are ignored."""
    done = {}
    for day in storage.list_names(spark, root):
        if not day.startswith("day="):
            continue
        for attempt in storage.list_names(spark, f"{root}/{day}"):
            path = f"{root}/{day}/{attempt}"
            if attempt.startswith("run=") and storage.path_exists(spark, f"{path}/_SUCCESS"):
                done[day[len("day="):]] = path
                break
    return done


def hit_history(spark: SparkSession, tables_dir: str, city="110000", url_prefix=URL_PREFIX, key=None,
                output_dir=None) -> DataFrame:
    """History of low-price codes over all snapshots, whatever order they arrive in.

    Each snapshot's codes are stored once, as `day=<pt>/run=<id>`, and the
    history is one aggregation over the days.  An attempt cut short by a stop
    has no success marker and is ignored, so a restart stores that day again.
    """
    tables = Tables.load(spark, tables_dir)
    root = settings_folder(_out(spark, output_dir, "hit_history"), _cfg(city, url_prefix))
    done = _complete_days(spark, root)
    pending = [pt for pt in snapshot_keys(tables.listings) if pt not in done]
    if pending:
        low = _low_hits_all(spark, tables, [pt[:8] for pt in pending], city, url_prefix, key)
        days, _ = storage.materialize(history.day_hits(low), "day_hits")
        for pt in pending:
            done[pt] = f"{root}/day={pt}/run={uuid.uuid4().hex}"
            days.where(F.col("pt") == pt).write.parquet(done[pt])
    schema = "pt string, house_code string, min_price double"
    days = spark.read.schema(schema).parquet(*done.values()) if done else spark.createDataFrame([], schema)
    return history.hit_history(days)


def all_city_strong_hits(spark: SparkSession, tables_dir: str, date=None, url_prefix=URL_PREFIX,
                         key=None) -> DataFrame:
    """Enriched strong hits of every city in one run; bands never cross cities."""
    tables = Tables.load(spark, tables_dir)
    date = date or latest_snapshot(tables.listings)
    run = RuleRun(spark, tables, date, _cfg(None, url_prefix), resolve_key(key), LABELS)
    return run.enriched_strong_hits.select(*ENRICHED_COLUMNS)


def all_city_low_price_report(spark: SparkSession, tables_dir: str, date=None, url_prefix=URL_PREFIX,
                              key=None) -> DataFrame:
    """Low-price report of every city; the city column holds the city code."""
    tables = Tables.load(spark, tables_dir)
    date = date or latest_snapshot(tables.listings)
    run = RuleRun(spark, tables, date, _cfg(None, url_prefix), resolve_key(key), LABELS)
    return run.low_price_report(city_column="hdic_city_id")


def band_width_profile(spark: SparkSession, tables_dir: str, city="110000") -> DataFrame:
    """Per snapshot and grouping: how many groups get a band and how many candidates are left without one."""
    from pricefence.plans.analysis import band_width_profile as profile
    return profile(RuleRun(spark, Tables.load(spark, tables_dir), None, _cfg(city)))


def price_change_hits(spark: SparkSession, tables_dir: str, city="110000", url_prefix=URL_PREFIX,
                      key=None) -> DataFrame:
    """Codes newly in a snapshot's low report whose price was higher on the snapshot before."""
    from pricefence.plans.analysis import price_change_hits as changes
    tables = Tables.load(spark, tables_dir)
    run = RuleRun(spark, tables, None, _cfg(city, url_prefix), resolve_key(key), LABELS)
    return changes(run, tables.listings)
