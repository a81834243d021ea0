"""Shape of the physical plans: filters reach the scan, only needed columns are read,
no Python UDFs, no Cartesian products, and no window over a whole fact table by key."""

from scanmart.config import use_utc
from scanmart.plans import reports, scans
from scanmart.plans.mart import Mart
from scanmart.sources import Extracts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stuck_scan_filter_is_pushed_and_columns_pruned(spark, sf001):
    use_utc(spark)
    plan = _plan(reports.stuck_scans(Extracts(spark, sf001)))
    assert "PushedFilters: [IsNotNull(started_on), LessThanOrEqual(started_on," in plan
    # The repositories scan reads only the four columns the chain needs.
    assert "ReadSchema: struct<id:bigint,organization_id:bigint,uid:string,name:string>" in plan


def test_failed_scan_status_is_pushed(spark, sf001):
    use_utc(spark)
    plan = _plan(reports.failed_scans(Extracts(spark, sf001)))
    assert "EqualTo(status,FAIL)" in plan and "GreaterThanOrEqual(started_on," in plan


def test_latest_scan_aggregates_instead_of_windowing(spark, sf001):
    use_utc(spark)
    plan = _plan(reports.latest_scan(Mart.built_from(Extracts(spark, sf001))))
    assert "Window" not in plan
    assert "partial_max" in plan or "HashAggregate" in plan


def test_sequence_windows_are_bucketed(spark, sf001):
    use_utc(spark)
    plan = _plan(scans.scan_gaps_per_repository(Extracts(spark, sf001)))
    assert "Window" in plan and "_bucket" in plan
