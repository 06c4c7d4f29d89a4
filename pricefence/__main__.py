"""Command line: the daily report and the backfill.

    python -m pricefence daily --tables DIR --output DIR [--date yyyyMMdd] [--city CODE] [--ui]
    python -m pricefence backfill --tables DIR --output DIR [--city CODE] [--ui]

The contact key is read from PRICEFENCE_CONTACT_KEY.  The session's
spark.checkpoint.dir must name a shared folder when running on a cluster.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from pricefence.config import DEFAULT, LABELS, ReportLabels


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pricefence")
    parser.add_argument("job", choices=["daily", "backfill"])
    parser.add_argument("--tables", required=True, help="folder holding the six input tables")
    parser.add_argument("--output", required=True, help="folder for exports and report files")
    parser.add_argument("--date", default=None, help="run date yyyyMMdd (default: newest snapshot)")
    parser.add_argument("--city", default="110000", help="city code of the peer population, or 'all'")
    parser.add_argument("--city-label", default=LABELS.city, help="city name written into the report")
    parser.add_argument("--rental-type-label", default=LABELS.rental_type, help="rental type written into the report")
    parser.add_argument("--k", type=float, default=DEFAULT.k, help="multiple of the quartile range between quartile and fence")
    parser.add_argument("--min-width", type=float, default=DEFAULT.min_width, help="bands must be wider than this")
    parser.add_argument("--url-prefix", default=DEFAULT.url_prefix)
    parser.add_argument("--ui", action="store_true", help="keep Spark's web UI on (off for batch runs)")
    args = parser.parse_args(argv)
    city = None if args.city == "all" else args.city
    labels = ReportLabels(args.city_label, args.rental_type_label)
    rule = DEFAULT.with_(k=args.k, min_width=args.min_width)

    builder = SparkSession.builder.appName(f"pricefence-{args.job}")
    if not args.ui:
        builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    spark = builder.getOrCreate()
    if args.job == "daily":
        from pricefence.plans.jobs import daily_report_run
        for row in daily_report_run(spark, args.tables, date=args.date, city=city,
                                    url_prefix=args.url_prefix, output_dir=args.output, labels=labels,
                                    rule=rule).collect():
            print(json.dumps(row.asDict(), ensure_ascii=False))
    else:
        from pricefence.plans.backfill import report_backfill, settings_folder
        from pricefence.sources.csv import completed_report_dates
        report = report_backfill(spark, args.tables, city=city, url_prefix=args.url_prefix,
                                 output_dir=args.output, labels=labels, rule=rule)
        folder = settings_folder(args.output, rule.with_(city=city, url_prefix=args.url_prefix), labels)
        counts = {r["pt"][:8]: r["count"] for r in report.groupBy("pt").count().collect()}
        for date in sorted(completed_report_dates(spark, folder)):
            print(json.dumps({"date": date, "rows": counts.get(date, 0)}))


if __name__ == "__main__":
    main()
