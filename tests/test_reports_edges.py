"""Boundary cases of the queue-health and usage reports. All rows, names and e-mail
addresses are made up for the tests."""

import datetime as dt

from scanmart.config import RunConfig, use_utc
from scanmart.plans import reports
from scanmart.sources import Extracts
from tests.tables import write_extracts

UTC = dt.timezone.utc


def T(*parts):
    return dt.datetime(*parts, tzinfo=UTC)


OWNERS = {
    "tenants": [(1, "t-1", T(2022, 1, 1), None, "sub", False, "cloud", [])],
    "organizations": [(10, "o-10", "Org", "org-10", "team", "A", None, 1, [])],
    "repositories": [
        (100, 10, "r-100", "repo", False, T(2022, 1, 1), None, False, '{"url": "https://git.example/100"}', "github", []),
        (101, 99, "r-101", "orphan", False, T(2022, 1, 1), None, False, None, "github", []),
    ],
}


def test_stuck_scans_boundary(spark):
    use_utc(spark)
    queue = [
        ("q-exact", 100, "step", "QUEUED", "m", T(2024, 1, 26, 0, 0), None),
        ("q-later", 100, "step", "QUEUED", "m", dt.datetime(2024, 1, 26, 0, 0, 0, 1, tzinfo=UTC), None),
        ("q-null", 100, "step", "QUEUED", "m", None, None),
        ("q-orphan", 101, "step", "QUEUED", "m", T(2024, 1, 20), None),
        ("q-old", 100, "step", None, "m", T(2024, 1, 20), T(2024, 1, 21)),
    ]
    folder = write_extracts(spark, {**OWNERS, "scan_queue": queue})
    rows = reports.stuck_scans(Extracts(spark, folder)).collect()
    assert [(r["scan_id"], r["scan_age"]) for r in rows] == [("q-exact", 12), ("q-old", 156)]
    # NULL updated_on sorts first in the descending order.
    assert rows[0]["updated_on"] is None and rows[1]["updated_on"] == "2024-01-21 00:00:00+00"


def test_stuck_pr_scans_status_and_dedupe(spark):
    use_utc(spark)
    base = (5, "r-100", None, T(2024, 1, 26, 1), T(2024, 1, 25), "s", "a" * 40, "b" * 40, None)
    pr = [
        (1,) + base[:2] + ("RUNNING",) + base[3:],
        (2,) + base[:2] + ("RUNNING",) + base[3:],  # differs only in id
        (3,) + base[:2] + (None,) + base[3:],
        (4,) + base[:2] + ("Success",) + base[3:],
        (6,) + base[:2] + ("SUCCESS",) + base[3:],
    ]
    folder = write_extracts(spark, {**OWNERS, "pr_queue": pr})
    rows = reports.stuck_pr_scans(Extracts(spark, folder)).collect()
    assert sorted(r["status"] for r in rows) == ["RUNNING", "Success"]
    assert all(r["scan_age"] == 36 for r in rows)


def test_failed_scans_week_bounds(spark):
    use_utc(spark)
    def scan(i, start):
        return (i, f"s-{i}", 100, start, None, "boom", "FAIL", True)
    history = [
        scan(1, T(2024, 1, 21, 0, 0)),
        scan(2, T(2024, 1, 25, 12, 0)),
        scan(3, dt.datetime(2024, 1, 20, 23, 59, 59, 999999, tzinfo=UTC)),
        scan(4, dt.datetime(2024, 1, 25, 12, 0, 0, 1, tzinfo=UTC)),
        (5, "s-5", 100, T(2024, 1, 22), None, "x", "fail", True),
    ]
    folder = write_extracts(spark, {**OWNERS, "scan_history": history})
    got = sorted(r["scan_id"] for r in reports.failed_scans(Extracts(spark, folder)).collect())
    assert got == ["s-1", "s-2"]
    sunday = RunConfig(as_of=T(2024, 1, 28, 9))
    assert reports.failed_scans(Extracts(spark, folder), sunday).count() == 0


def test_latest_scan_null_start_wins(spark):
    use_utc(spark)
    history = [
        (1, "a", 100, T(2024, 1, 10), None, "s1", "SUCCESS", True),
        (2, "b", 100, T(2024, 1, 20), None, "s2", "FAIL", True),
        (3, "c", 100, None, None, "s3", None, False),
        (4, "d", 101, T(2024, 1, 5), None, "boom", "FAIL", True),
        (5, "e", 101, T(2024, 1, 5), None, "tie", "FAIL", True),
    ]
    folder = write_extracts(spark, {**OWNERS, "scan_history": history})
    rows = reports.run_report_latest_scan(spark, folder).collect()
    assert [(r["repository_id"], r["scan_count"], r["status"], r["current_step"], r["date_of_scan"]) for r in rows] == [
        (100, 3, None, "", None),
        (101, 2, "FAIL", "tie", dt.date(2024, 1, 5)),
    ]
    assert rows[0]["repo_url"] == "https://git.example/100"


def test_pr_outcomes_counts_attempts(spark):
    use_utc(spark)
    prs = [(7, "1234", T(2024, 1, 1), "r-100")]
    def attempt(i, status, uid="r-100"):
        return (i, 7, uid, status, None, T(2024, 1, 2), "s", "a", "b", None)
    pr = [attempt(1, "SUCCESS"), attempt(2, "FAIL"), attempt(3, "ABORT"), attempt(4, "FAIL", "r-101")]
    folder = write_extracts(spark, {**OWNERS, "review_requests": prs, "pr_queue": pr})
    row = reports.run_report_pr_outcomes(spark, folder).first()
    assert (row["total_prs_scanned"], row["successful"], row["failed"], row["no_files"]) == (3, 1, 1, 0)


def test_churn_exclusions(spark):
    use_utc(spark)
    def event(i, email):
        e = "null" if email is None else f'"{email}"'
        meta = ('{"old_value": {"user_name": "u", "customer_id": "c", "email": %s, '
                '"reasons": ["a[1]", "b"], "created_dt": "2024-01-01T23:30:00-05:00"}, "new_value": null}' % e)
        return (i, "ACCOUNT_DELETED", meta, T(2024, 1, 10))
    events = [event(1, "a@STAFF.example"), event(2, "a@notstaff.example"), event(3, "u4@mail.example"),
              event(4, None), event(5, "U4@mail.example")]
    folder = write_extracts(spark, {"event_log": events})
    cfg = RunConfig(excluded_emails=("u4@mail.example",))
    from scanmart.plans.mart import Mart
    rows = reports.churn(Mart.built_from(Extracts(spark, folder), cfg), cfg).collect()
    assert [r["email"] for r in rows] == ["U4@mail.example"]
    r = rows[0]
    assert r["churn_details"] == '"a1","b"'
    assert r["account_created_date"] == dt.date(2024, 1, 1)
    assert (r["account_used_period_total_days"], r["account_used_period_months"]) == ("9", "9 Day ")
