"""Command line for the scheduled jobs: ``python -m scanmart <job> ...``.

Examples::

    python -m scanmart daily --extracts /data/extracts --mart /data/mart --bundles /data/bundles
    python -m scanmart daily --as-of 2024-01-26T12:00:00+00:00 --jobs refresh_mart usage_reports \\
        queue_health_reports --extracts ... --mart ... --bundles ...
    python -m scanmart refresh --extracts /data/extracts --mart /data/mart
"""

from __future__ import annotations

import argparse
import sys
from datetime import datetime

from pyspark.sql import SparkSession

from scanmart.config import RunConfig, use_utc
from scanmart.plans import pipelines
from scanmart.sinks import SnapshotStore
from scanmart.sources import Extracts


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="scanmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["daily", "refresh", "usage-reports", "queue-health"])
    parser.add_argument("--extracts", required=True, help="folder with <table>.parquet per raw table")
    parser.add_argument("--mart", help="mart snapshot store (refresh, daily, usage-reports)")
    parser.add_argument("--bundles", help="folder for dated report bundles")
    parser.add_argument("--as-of", help="run instant, ISO 8601 with offset (default 2024-01-26T12:00:00+00:00)")
    parser.add_argument("--jobs", nargs="+", default=["queue_health_reports"], choices=list(pipelines.JOBS),
                        help="jobs of the daily run, run in fixed order")
    parser.add_argument("--exclude-suffix", action="append", help="excluded e-mail ending (repeatable)")
    parser.add_argument("--exclude-email", action="append", help="excluded e-mail address (repeatable)")
    return parser.parse_args(argv)


def config_from(args: argparse.Namespace) -> RunConfig:
    cfg = RunConfig()
    if args.as_of:
        cfg = cfg.with_as_of(datetime.fromisoformat(args.as_of))
    if args.exclude_suffix is not None or args.exclude_email is not None:
        cfg = RunConfig(
            as_of=cfg.as_of,
            excluded_suffixes=tuple(args.exclude_suffix or ()),
            excluded_emails=tuple(args.exclude_email or ()),
        )
    return cfg


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    cfg = config_from(args)
    spark = spark or SparkSession.builder.appName(f"scanmart-{args.job}").getOrCreate()
    use_utc(spark)
    extracts = Extracts(spark, args.extracts)
    try:
        if args.job == "daily":
            out = pipelines.daily_report_run(extracts, args.mart, args.bundles, cfg, enabled=args.jobs)
        elif args.job == "refresh":
            out = pipelines.refresh_mart(extracts, SnapshotStore(spark, args.mart), cfg)
        elif args.job == "usage-reports":
            mart = pipelines.published_mart(SnapshotStore(spark, args.mart))
            out = pipelines.usage_reports(mart, args.bundles, cfg)
        else:
            out = pipelines.queue_health_reports(extracts, args.bundles, cfg)
    except pipelines.RunFailed as failed:
        failed.outcomes.show(truncate=False)
        return 1
    out.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
