"""Delimited-text sinks and sources.

Text round-trips exactly: fields are quoted RFC-4180 style (quotes doubled),
outer spaces kept, and NULL is an empty field while an empty string is `""`.
The read-back uses the declared schema (never inferred), so phone numbers keep
their leading zeros.

Reports have Chinese headers and one file per snapshot date, named from its row
count and date.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricefence.config import LABELS, REPORT_FILE_NAME
from pricefence.sources import storage

_COMMON = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8"}
_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_WRITE = _SPACES | {"nullValue": "", "emptyValue": '""'}
# No text equals this control character, so only an empty unquoted field is read as NULL.
_READ = _SPACES | {"nullValue": "\u0001", "emptyValue": "", "multiLine": "true"}


def export_hits(df: DataFrame, path: str, sep: str = ",") -> None:
    """Writes rows as delimited text with a header row into a new folder `path`."""
    (df.write.options(**_COMMON, **_WRITE).option("sep", sep)
     .mode("errorifexists").csv(path))


def read_hits(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Reads an export back with a declared schema; quoted line breaks are kept (multiLine)."""
    return (spark.read.schema(schema).options(**_COMMON, **_READ).option("sep", sep)
            .option("mode", "FAILFAST").csv(path))


def report_file_name(rows: int, date: str, market: str = LABELS.file) -> str:
    return REPORT_FILE_NAME.format(rows=int(rows), market=market, date=date)


def with_headers(df: DataFrame, headers: Sequence[str]) -> DataFrame:
    if len(headers) != len(df.columns):
        raise ValueError("one header per column is required")
    return df.select(*[F.col(c).alias(h) for c, h in zip(df.columns, headers)])


def _report_writer(df: DataFrame):
    return df.write.options(**_COMMON, **_WRITE)


def _write_named_files(df: DataFrame, out_dir: str, part: str,
                       name: dict[str, Callable[[int], str]]) -> dict[str, tuple[str, int]]:
    """One CSV file for each key of `name` under `out_dir/<part>=<key>/`, named from its number of rows.

    One job writes all files and counts their rows, with dynamic partition
    overwrite, so writing a key again replaces it.  A key without rows gets a
    file with only the header.  Returns {key: (file name, rows)}.
    """
    spark = df.sparkSession
    out_dir = out_dir.rstrip("/")
    rows = storage.count_while_writing(df.repartition(max(1, len(name)), part), part, list(name), lambda dealt: (
        _report_writer(dealt).option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy(part).csv(out_dir)))
    result = {}
    for key, file_name in name.items():
        folder = f"{out_dir}/{part}={key}"
        if not rows[key]:
            empty = spark.createDataFrame([], df.drop(part).schema).repartition(1)
            _report_writer(empty).mode("overwrite").csv(folder)
        [written] = (n for n in storage.list_names(spark, folder) if n.startswith("part-"))
        storage.rename(spark, f"{folder}/{written}", f"{folder}/{file_name(rows[key])}")
        result[key] = (file_name(rows[key]), rows[key])
    return result


def write_report_files(df: DataFrame, out_dir: str, headers: Sequence[str], dates: Sequence[str],
                       market: str = LABELS.file) -> dict[str, tuple[str, int]]:
    """One CSV file per run date under `out_dir/date=<yyyyMMdd>/`, also for a date without rows.

    Files are named from their rows, the market and the date.  Returns {date: (file name, rows)}.
    """
    dated = with_headers(df, headers).withColumn("date", F.substring(F.col("pt"), 1, 8))
    return _write_named_files(dated, out_dir, "date", {date: partial(report_file_name, date=date, market=market) for date in dates})


def write_market_files(df: DataFrame, out_dir: str, headers: Sequence[str], date: str,
                       markets: Sequence[str]) -> dict[str, tuple[str, int]]:
    """One CSV file for each of `markets` under `out_dir/date=<date>/market=<number>/`, also for one without rows.

    `df` holds the number of each row's market, from 0, in its last column,
    `market`.  Returns {number: (file name, rows)}.
    """
    named = with_headers(df.withColumn("market", F.col("market").cast("string")), [*headers, "market"])
    return _write_named_files(named, f"{out_dir.rstrip('/')}/date={date}", "market", {
        str(i): partial(report_file_name, date=date, market=market) for i, market in enumerate(markets)})


def completed_report_dates(spark: SparkSession, out_dir: str) -> set[str]:
    """Dates whose report file has been named, the last step of writing a date."""
    done = set()
    for entry in storage.list_names(spark, out_dir):
        if entry.startswith("date="):
            date = entry[len("date="):]
            if any(n.startswith("价格异常_") and f"_pt{date}" in n and n.endswith(".csv")
                   for n in storage.list_names(spark, f"{out_dir.rstrip('/')}/{entry}")):
                done.add(date)
    return done


def read_report_files(spark: SparkSession, out_dir: str, schema: T.StructType, headers: Sequence[str],
                      dates: Sequence[str] | None = None) -> DataFrame:
    """Reads report files back: typed by `schema`, matched to the files' `headers`, optionally some dates."""
    if not any(n.startswith("date=") for n in storage.list_names(spark, out_dir)):
        return spark.createDataFrame([], schema)
    as_written = T.StructType([T.StructField(h, f.dataType, True) for h, f in zip(headers, schema.fields)])
    df = spark.read.schema(as_written).options(**_COMMON, **_READ).csv(out_dir.rstrip("/"))
    if dates is not None:
        # partition discovery may type the folder value as a number
        df = df.where(F.col("date").cast("string").isin(list(dates)))
    return df.select(*[F.col(h).alias(f.name) for h, f in zip(headers, schema.fields)])


def report_manifest(report: DataFrame, date: str, market: str = LABELS.file) -> DataFrame:
    """One row: file name, row count and run date of a report, counted by Spark.

    The date is the run parameter, never read from the rows, so a report of
    zero or one row still gets a valid name.
    """
    prefix, rest = REPORT_FILE_NAME.split("{rows}")
    middle = rest.format(market=market, date=date)
    rows = F.count(F.lit(1)).cast("long")
    return report.agg(rows.alias("row_count")).select(
        F.concat(F.lit(prefix), F.col("row_count").cast("string"), F.lit(middle)).alias("file_name"),
        "row_count", F.lit(date).alias("run_date"))
