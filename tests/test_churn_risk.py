"""The churn model learns a planted signal: users whose repositories are no longer scanned
delete their accounts. All users and events are made up for the test."""

import datetime as dt
import json
import random

from scanmart.config import use_utc
from scanmart.plans.churn_risk import churn_risk_scores, user_deletions
from scanmart.sources import Extracts
from tests.tables import write_extracts

UTC = dt.timezone.utc
AS_OF = dt.datetime(2023, 10, 28, tzinfo=UTC)


def _tables(users=240):
    rnd, day = random.Random(4), dt.timedelta(days=1)
    t = {name: [] for name in ("users", "organizations", "repositories", "scan_history", "event_log", "billing_accounts")}
    for u in range(users):
        made = AS_OF - rnd.randint(300, 600) * day
        quits = AS_OF + rnd.randint(-180, 89) * day if u % 3 == 0 else None
        t["users"].append((u, f"user{u}@mail.example", made, []))
        t["organizations"].append((u, f"o{u}", f"o{u}", f"o{u}", "team", "A", None, 1, [(u, u, "A", made, 1)]))
        t["repositories"].append((u, u, f"r{u}", f"r{u}", True, made, None, False, "{}", "github", []))
        t["billing_accounts"].append((u, u, f"c{u}", made))
        at = made
        while at < (quits - 100 * day if quits else AS_OF):  # those who leave stop scanning first
            t["scan_history"].append((len(t["scan_history"]), "s", u, at, at, "DONE", "SUCCESS", True))
            at += 20 * day
        if quits:
            gone = {"old_value": {"user_name": f"u{u}", "customer_id": f"c{u}", "email": None, "reasons": []}, "new_value": None}
            t["event_log"].append((u, "ACCOUNT_DELETED", json.dumps(gone), quits))
    return t


def test_scores_every_active_user_and_finds_the_signal(spark):
    use_utc(spark)
    tables = _tables()
    extracts = Extracts(spark, write_extracts(spark, tables))
    gone = {r["user_id"]: r["deleted_on"].replace(tzinfo=UTC) for r in user_deletions(extracts).collect()}
    assert len(gone) == 80
    risk = {r["user_id"]: r["risk"] for r in churn_risk_scores(extracts).collect()}
    assert set(risk) == {u[0] for u in tables["users"] if u[0] not in gone or gone[u[0]] > AS_OF}
    leaving, staying = [risk[u] for u in risk if u in gone], [risk[u] for u in risk if u not in gone]
    assert sum(a > b for a in leaving for b in staying) > 0.8 * len(leaving) * len(staying)


def test_without_deletions_every_risk_is_zero(spark):
    use_utc(spark)
    tables = _tables(9) | {"event_log": []}
    assert {r["risk"] for r in churn_risk_scores(Extracts(spark, write_extracts(spark, tables))).collect()} == {0.0}
