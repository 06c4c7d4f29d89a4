"""Shared working folders and lineage cuts.

Intermediate tables go under the folder the cluster names in
`spark.checkpoint.dir`, which every executor can reach.  A session without
that setting uses a folder of its SQL warehouse, which is shared as well.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, or one in the warehouse where none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return str(current)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return str(sc.getCheckpointDir() or configured)
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    sc.setCheckpointDir(f"{warehouse.rstrip('/')}/_checkpoints")
    return str(sc.getCheckpointDir())


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/pricefence/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "stage") -> tuple[DataFrame, int]:
    """Cut lineage by writing a table under the shared checkpoint folder; return it and its rows.

    The stage is computed once, in one job: the row count is observed while
    the table is written.  The count is the checked size that decides whether
    a later join may broadcast the stage, and the read-back table gives the
    planner real file sizes.  Losing an executor later costs nothing, since
    the table is on shared storage.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, 'stages')}/{name}"
    seen = Observation(f"rows_{uuid.uuid4().hex}")
    (df.observe(seen, F.count(F.lit(1)).alias("rows")).hint("rebalance")
     .write.mode("errorifexists").parquet(path))
    table = spark.read.schema(df.schema).parquet(path)
    try:
        rows = int(seen.get.get("rows", 0) or 0)
    except Exception:
        # a plan the optimizer proves empty drops its observation; count the written table instead
        rows = table.count()
    return table, rows


def count_while_writing(df: DataFrame, column: str, keys: Sequence[str], write: Callable[[DataFrame], None]) -> dict[str, int]:
    """Runs `write(df)` and returns the rows of each of `keys`, counted by the same job.

    `df` should end in the shuffle that deals out its files: a stage before one can
    run twice when an executor is lost, and would count twice.
    """
    seen = Observation(f"rows_{uuid.uuid4().hex}")
    write(df.observe(seen, *(F.count(F.when(F.col(column) == key, 1)).alias(f"n{i}") for i, key in enumerate(keys))))
    try:
        found = seen.get
        return {key: int(found[f"n{i}"]) for i, key in enumerate(keys)}
    except Exception:
        # a plan the optimizer proves empty drops its observation
        found = {r[column]: r["count"] for r in df.groupBy(column).count().collect()}
        return {key: found.get(key, 0) for key in keys}


def hadoop_fs(spark: SparkSession, path: str):
    """Hadoop FileSystem and Path for `path` (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = hadoop_fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = hadoop_fs(spark, src)
    _, d = hadoop_fs(spark, dst)
    if not fs.rename(s, d):
        raise IOError(f"could not move {src} to {dst}")


def write_snapshots(df: DataFrame, path: str, pts, fmt: str = "parquet") -> DataFrame:
    """Writes `df` as a table partitioned by pt, replacing exactly the snapshots `pts`; returns them.

    Snapshots with rows are replaced by dynamic partition overwrite; a
    snapshot left with no rows has its folder replaced by an empty file, so a
    re-run never keeps stale rows.  The rebalance hint lets adaptive
    execution size the files of each snapshot.
    """
    spark = df.sparkSession
    pts = sorted(set(pts))
    rows = count_while_writing(df.hint("rebalance", "pt"), "pt", pts, lambda dealt: (
        dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("pt").format(fmt).save(path)))
    data_schema = df.drop("pt").schema
    for pt in pts:
        if not rows[pt]:
            spark.createDataFrame([], data_schema).write.mode("overwrite").format(fmt).save(f"{path}/pt={pt}")
    return spark.read.schema(df.schema).format(fmt).load(path).where(F.col("pt").isin(pts))
