"""The scan load forecast on held-out weeks, and on made-up scans."""

import datetime as dt

import pytest

from scanmart.config import RunConfig, use_utc
from scanmart.plans.forecast import run_scan_load_forecast, scan_load_forecast
from scanmart.sources import Extracts
from tests.tables import write_extracts

UTC = dt.timezone.utc
HOUR = dt.timedelta(hours=1)


@pytest.mark.parametrize("start", [dt.datetime(2024, 1, 24, tzinfo=UTC), dt.datetime(2023, 10, 4, 7, tzinfo=UTC)])
def test_forecast_beats_the_week_before(spark, sf01, start):
    found = run_scan_load_forecast(spark, sf01, RunConfig(as_of=start)).orderBy("hour").collect()
    scans = Extracts(spark, sf01)["scan_history"].dropDuplicates(["id"]).where("started_on is not null")
    hours = [(r[0].replace(tzinfo=UTC) - start) // HOUR for r in scans.select("started_on").collect()]
    true, naive = ([hours.count(h + shift) for h in range(168)] for shift in (0, -168))
    error = lambda values: sum((a - b) ** 2 for a, b in zip(values, true))
    assert [r["hour"].replace(tzinfo=UTC) for r in found] == [start + h * HOUR for h in range(168)]
    assert all(r["expected"] >= 0 for r in found) and error(r["expected"] for r in found) < error(naive)


def test_forecast_of_made_up_scans(spark):
    """Two scans every Monday at 9 and one at 10 for five weeks, repeats and later scans aside."""
    use_utc(spark)
    start, rows = dt.datetime(2024, 1, 1, tzinfo=UTC), []
    for week in range(-5, 0):
        for k, hour in enumerate((9, 9, 10)):
            at = start + week * 7 * 24 * HOUR + hour * HOUR
            rows += [(10 * week + k, "s", 1, at, None, "x", "FAIL", True)] * (k + 1)
    rows += [(900, "s", 1, start, None, "x", "FAIL", True), (901, "s", 1, None, None, "x", "FAIL", True)]
    extracts = Extracts(spark, write_extracts(spark, {"scan_history": rows}))
    found = {r["hour"]: r["expected"] for r in scan_load_forecast(extracts, RunConfig(as_of=start)).collect()}
    busy = {h.hour: round(e, 6) for h, e in found.items() if e}
    assert len(found) == 168 and busy == {9: 2.0, 10: 1.0} and all(h.day == 1 for h, e in found.items() if e)
    assert {r["expected"] for r in scan_load_forecast(extracts, RunConfig(as_of=start - 400 * 24 * HOUR)).collect()} == {0.0}
    with pytest.raises(ValueError):
        scan_load_forecast(extracts, RunConfig(as_of=start + HOUR / 2))
