"""The command line runs the nightly jobs."""

import tempfile

from scanmart.__main__ import config_from, main, parse_args


def test_daily_run_from_the_command_line(spark, sf001):
    mart = tempfile.mkdtemp(prefix="scanmart-cli-mart-")
    bundles = tempfile.mkdtemp(prefix="scanmart-cli-bundles-")
    args = ["daily", "--extracts", sf001, "--mart", mart, "--bundles", bundles,
            "--jobs", "refresh_mart", "queue_health_reports"]
    assert main(args, spark) == 0
    assert main(["usage-reports", "--extracts", sf001, "--mart", mart, "--bundles", bundles], spark) == 0


def test_config_options():
    cfg = config_from(parse_args(["queue-health", "--extracts", "x", "--as-of", "2024-01-28T09:00:00+00:00",
                                  "--exclude-suffix", "corp.example"]))
    assert cfg.week_start.isoformat() == "2024-01-28T00:00:00+00:00"
    assert cfg.excluded_suffixes == ("corp.example",) and cfg.excluded_emails == ()
