"""Low-price reports kept current while listing rows arrive as a stream.

Listing rows arrive in micro-batches, and rows of a snapshot may arrive after
rows of later snapshots.  A late row changes the price counts of its brand and
its business circle, and only a fence that moves can change how listings that
came before are judged.  So each micro-batch:

1. lands its rows, and adds their counts of distinct prices per group to those
   of the batches before;
2. takes new quartiles, from the counts, of the groups that got rows;
3. tests the new rows, and those earlier ones in whose groups a fence moved.
   Other hits stay as they are;
4. replaces the reports of the snapshots it touched, an empty report included.

Rows, counts, bands and hits are stored by snapshot and batch.  A batch only reads
what earlier batches have left and replaces its own part, so one that runs again
after a stop adds nothing twice.  Progress lives in the stream checkpoint.
Bands come from exact counts, whatever quartile method the rule names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricefence.config import DEFAULT, LABELS, ReportLabels, RuleConfig
from pricefence.functions.crypto import resolve_key
from pricefence.operators.bands import GROUP_CODE, GROUP_KIND, min_width_gate, stack_groupings, with_fences
from pricefence.operators.detect import strong_hits_filter
from pricefence.operators.joins import join_null_safe
from pricefence.operators.quartiles import W, X, quartiles_from_counts, value_counts
from pricefence.plans.rental import PEERS, PRICE, RuleRun, attach_groups, online_candidates, peer_population
from pricefence.sources import schemas
from pricefence.sources.snapshot import Tables
from pricefence.sources.storage import materialize, write_snapshots

GROUP = [GROUP_KIND, "pt", "hdic_city_id", GROUP_CODE]
_GROUPED = [T.StructField(name, T.StringType()) for name in GROUP]
STORED = {
    "landing": schemas.LISTINGS,
    "counts": T.StructType([*_GROUPED, T.StructField(X, T.DoubleType()), T.StructField(W, T.LongType())]),
    "bands": T.StructType([*_GROUPED, *(T.StructField(n, T.LongType()) for n in ("house_number", "price_count")),
                           *(T.StructField(n, T.DoubleType()) for n in ("q1", "q3", "low", "high"))]),
    "hits": schemas.LISTINGS,
}


class _BandedRun(RuleRun):
    """The rule over given listings, with bands that are known already."""

    def __init__(self, *args, bands: tuple[DataFrame, int]):
        super().__init__(*args)
        self._bands = bands


class StreamState:
    """What the batches before number `batch` have left for the snapshots `pts`, and this batch's own part."""

    def __init__(self, spark: SparkSession, root: str, batch: int, pts: list[str]):
        self.spark, self.root, self.batch, self.pts = spark, root, batch, pts

    def write(self, name: str, rows: DataFrame) -> None:
        (rows.withColumn("batch", F.lit(self.batch).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("pt", "batch").parquet(f"{self.root}/{name}"))

    def read(self, name: str) -> DataFrame:
        """Rows of these snapshots from all batches up to this one, with their `batch`."""
        schema = T.StructType([*STORED[name].fields, T.StructField("batch", T.LongType())])
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}").where(
            F.col("pt").isin(self.pts) & (F.col("batch") <= self.batch))

    def own(self, name: str) -> DataFrame:
        return self.read(name).where(F.col("batch") == self.batch).drop("batch")

    def before(self, name: str) -> DataFrame:
        """The version left by the last earlier batch that brought rows of each snapshot."""
        if not hasattr(self, "_versions"):
            earlier = self.read("landing").where(F.col("batch") < self.batch)
            # One number per touched snapshot.
            self._versions = {r["pt"]: r["batch"] for r in earlier.groupBy("pt").agg(F.max("batch").alias("batch")).collect()}
        if not self._versions:
            return self.spark.createDataFrame([], STORED[name])
        last = F.lit(False)
        for pt, batch in self._versions.items():
            last = last | ((F.col("pt") == pt) & (F.col("batch") == batch))
        return self.read(name).where(last).drop("batch")


def _update_bands(state: StreamState, cfg: RuleConfig) -> tuple[DataFrame, int]:
    """Stores the bands after this batch; returns the groups whose fences moved and their number."""
    stacked = stack_groupings(peer_population(state.own("landing"), cfg), ["pt", "hdic_city_id"], PEERS, PRICE)
    state.write("counts", value_counts(stacked, GROUP, PRICE))
    changed = state.own("counts").select(*GROUP).distinct()
    counts = join_null_safe(state.read("counts"), changed, GROUP, "left_semi").groupBy(*GROUP, X).agg(F.sum(W).alias(W))
    fresh = min_width_gate(with_fences(quartiles_from_counts(counts, GROUP), cfg.k), cfg.min_width)
    fresh, _ = materialize(fresh.select(*STORED["bands"].names), "fresh_bands")
    old = state.before("bands")
    state.write("bands", join_null_safe(old, changed, GROUP, "left_anti").unionByName(fresh))

    fences = lambda bands, name: bands.select(*GROUP, F.struct("low", "high").alias(name))
    both = join_null_safe(join_null_safe(changed, fences(old, "old"), GROUP, "left"), fences(fresh, "new"), GROUP, "left")
    return materialize(both.where(~F.col("old").eqNullSafe(F.col("new"))).select(*GROUP, F.lit(True).alias("moved")), "moved_groups")


def _update_hits(state: StreamState, run: RuleRun, moved: DataFrame, n_moved: int) -> None:
    """Stores the listings outside both bands after this batch."""
    columns = schemas.LISTINGS.names
    cfg = run.cfg
    in_moved = F.coalesce("brand_moved", "area_moved", F.lit(False))
    mark = lambda rows: attach_groups(rows, moved, n_moved, cfg.broadcast_rows, ["moved"])
    kept, rows = state.before("hits"), state.own("landing")
    if n_moved:
        kept = mark(kept).where(~in_moved)
        rows = mark(online_candidates(peer_population(state.read("landing"), cfg), cfg)).where(in_moved | (F.col("batch") == state.batch))
    judged = run.attach_bands(online_candidates(peer_population(rows.select(*columns), cfg), cfg), "inner")
    state.write("hits", strong_hits_filter(judged).select(*columns).unionByName(kept.select(*columns)))


def _process_batch(spark: SparkSession, tables: Tables, root: str, cfg: RuleConfig, key, labels: ReportLabels):
    def handle(batch: DataFrame, batch_id: int) -> None:
        StreamState(spark, root, int(batch_id), []).write("landing", batch)
        touched = [r["pt"] for r in batch.select("pt").distinct().collect() if r["pt"] is not None]
        if not touched:
            return
        state = StreamState(spark, root, int(batch_id), touched)
        moved, n_moved = _update_bands(state, cfg)
        bands = state.own("bands")
        bands = bands, bands.count()
        dates = [pt[:8] for pt in touched]
        _update_hits(state, _BandedRun(spark, tables, dates, cfg, bands=bands), moved, n_moved)
        run = _BandedRun(spark, tables.with_listings(state.own("hits")), dates, cfg, key, labels, bands=bands)
        write_snapshots(run.low_price_report(), f"{root}/reports", touched)

    return handle


def run_report_stream(spark: SparkSession, listing_stream: DataFrame, tables_dir: str, output_dir: str,
                      cfg: RuleConfig = DEFAULT, key: str | bytes | None = None, labels: ReportLabels = LABELS,
                      available_now: bool = True):
    """Starts the stream; with `available_now` it processes what has arrived and stops.

    Returns the started query.  The report table is `<output_dir>/reports`.
    """
    tables = Tables.load(spark, tables_dir)
    out = output_dir.rstrip("/")
    writer = (listing_stream.writeStream
              .foreachBatch(_process_batch(spark, tables, out, cfg, resolve_key(key), labels))
              .option("checkpointLocation", f"{out}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current report table of a stream's output folder."""
    cols = [f.name for f in schemas.REPORT.fields]
    path = f"{output_dir.rstrip('/')}/reports"
    return spark.read.schema(schemas.REPORT).parquet(path).select(*cols)


def listing_file_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing rows arriving as Parquet files in `source_dir`.

    A trigger takes all files that have arrived, so each snapshot they touch is recomputed once.
    """
    return spark.readStream.schema(schemas.LISTINGS).parquet(source_dir)


def report_stream(spark: SparkSession, source_dir: str, tables_dir: str, output_dir: str,
                  city: str | None = "110000", url_prefix: str = DEFAULT.url_prefix, key=None,
                  labels: ReportLabels = LABELS, rule: RuleConfig = DEFAULT) -> DataFrame:
    """Runs the stream over the files that have arrived and returns the report table."""
    cfg = rule.with_(city=city, url_prefix=url_prefix)
    query = run_report_stream(spark, listing_file_stream(spark, source_dir), tables_dir,
                              output_dir, cfg, key, labels, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return read_reports(spark, output_dir)
