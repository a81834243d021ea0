"""Hand-worked cases of the user activity report. All rows are made up for the test."""

import datetime as dt

import pytest

from scanmart.config import RunConfig, use_utc
from scanmart.plans.mart import Mart
from scanmart.plans.reports import user_activity
from scanmart.sources import Extracts
from tests.tables import write_extracts

UTC = dt.timezone.utc
T0 = dt.datetime(2023, 1, 1, tzinfo=UTC)
CODES = [("language", 1, "Go"), ("language", 2, "Rust"), ("role", 1, "member"), ("package", 1, "Team")]
TENANTS = [(1, "t-1", T0, None, "s", False, "cloud", [(1, T0, dt.datetime(2024, 1, 30, tzinfo=UTC))])]
ORGS = [(10, "o-10", "Org", "org-10", "team", "A", None, 1, [(1, 100, "A", T0, 1)])]


def _integration(i):
    return (i, 1, "A", T0, None, dt.datetime(2024, 1, 20, tzinfo=UTC), T0)


USERS = [
    (100, "a@mail.example", T0, [_integration(1), _integration(2)]),
    (200, "b@mail.example", T0, []),
]


def _repo(i, langs):
    return (i, 10, f"r-{i}", f"repo{i}", False, T0, None, False, None, "github", [(i * 10 + k, l) for k, l in enumerate(langs)])


def _scans(repo, n):
    return [(repo * 100 + k, f"s-{repo}-{k}", repo, T0 + dt.timedelta(days=k), None, "x", "SUCCESS", True) for k in range(n)]


def _loc(i, ident, value):
    return (i, "t-1", "loc", value, ident)


CASES = {
    "languages and integrations multiply scans": (
        [_repo(1, [1, 2])], _scans(1, 3), [_loc(1, "r-1", 1000.0)], (1, 1000.0, 12, "Go,Rust")),
    "two repositories with one loc value": (
        [_repo(1, [1]), _repo(2, [2])], _scans(1, 1) + _scans(2, 1),
        [_loc(1, "r-1", 1000.0), _loc(2, "r-2", 1000.0)], (2, 1000.0, 4, "Go,Rust")),
    "one repository with two loc values": (
        [_repo(1, [1])], _scans(1, 1), [_loc(1, "r-1", 1000.0), _loc(2, "r-1", 2000.0)], (2, 3000.0, 4, "Go")),
    "repository without a language": (
        [_repo(1, [])], _scans(1, 2), [_loc(1, "r-1", 1000.0)], (0, None, 0, "")),
}


@pytest.mark.parametrize("case", list(CASES))
def test_member_row(spark, case):
    use_utc(spark)
    repos, scans, metering, (repos_n, loc, scans_n, langs) = CASES[case]
    folder = write_extracts(spark, {
        "codes": CODES, "tenants": TENANTS, "organizations": ORGS, "users": USERS,
        "repositories": repos, "scan_history": scans, "metering": metering,
    })
    rows = {r["email"]: r for r in user_activity(Mart.built_from(Extracts(spark, folder)), RunConfig()).collect()}
    member = rows["a@mail.example"]
    assert (member["repository_count"], member["loc"], member["number_of_scan"], member["languages"]) == (
        repos_n, loc, scans_n, langs)
    assert member["organization"] == "org-10" and member["role_name"] == "member"
    assert member["subscription_details"] == "Subscription will expire in 3 days 12 Hours "
    # A user with no integration reaches no organization.
    lone = rows["b@mail.example"]
    assert (lone["organization"], lone["user_status"], lone["subscription_details"]) == (
        None, "Active", "Free package subscription")
    assert (lone["repository_count"], lone["loc"], lone["number_of_scan"], lone["languages"]) == (0, None, 0, "")
