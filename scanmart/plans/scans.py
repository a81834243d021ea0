"""Full-scan analytics over the scan history.

Where a query speaks of distinct scan rows, stored repeats (identical copies of a row,
which share its id) count once: the needed columns are projected together with the id and
then de-duplicated, which shuffles only those columns. Aggregations run before joins to
dimensions, so the history is reduced map-side before any shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanmart.config import DEFAULT_CONFIG, RunConfig, new_work_dir, use_utc
from scanmart.functions import hours_between, seconds_between, week_start_sunday
from scanmart.operators.ownership import ownership
from scanmart.operators.sequence import BUCKET, previous_and_position, running_max, with_bucket
from scanmart.sources import Extracts



def failed() -> Column:
    """Status exactly 'FAIL' (case-sensitive)."""
    return F.col("status") == "FAIL"


def distinct_scans(extracts: Extracts, *cols: str) -> DataFrame:
    """Distinct scan rows projected to ``cols`` (plus id, which identifies a stored row)."""
    keep = ["id"] + [c for c in cols if c != "id"]
    return extracts["scan_history"].select(*keep).distinct()


# ----------------------------------------------------------------------------- counts
def daily_scan_status_counts(extracts: Extracts) -> DataFrame:
    """Scans started per UTC day and status (stored repeats included; NULL groups kept)."""
    s = extracts["scan_history"]
    return s.groupBy(F.to_date("started_on").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("scans")
    )


DAILY_SCAN_STATUS_COUNTS_SQL = """
SELECT CAST(timezone('UTC', started_on) AS DATE) AS day, status, count(*) AS scans
FROM scan_history GROUP BY 1, 2
"""


def hourly_scan_load(extracts: Extracts) -> DataFrame:
    """Scans, distinct repositories and failures per UTC hour of start."""
    s = extracts["scan_history"].where(F.col("started_on").isNotNull())
    return s.groupBy(F.date_trunc("hour", "started_on").alias("window_start")).agg(
        F.count(F.lit(1)).alias("scans"),
        F.count_distinct("repository_id").alias("repositories"),
        F.count(F.when(failed(), 1)).alias("failed"),
    )


HOURLY_SCAN_LOAD_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', started_on))) AS window_start, count(*) AS scans,
       count(DISTINCT repository_id) AS repositories,
       count(*) FILTER (WHERE status = 'FAIL') AS failed
FROM scan_history WHERE started_on IS NOT NULL GROUP BY 1
"""


def scan_duration_by_repository(extracts: Extracts) -> DataFrame:
    """Completed scans per repository with min, mean and max duration in seconds."""
    s = distinct_scans(extracts, "repository_id", "started_on", "ended_on").where(
        F.col("started_on").isNotNull()
        & F.col("ended_on").isNotNull()
        & (F.col("ended_on") >= F.col("started_on"))
    )
    d = seconds_between("started_on", "ended_on")
    return s.groupBy("repository_id").agg(
        F.count(F.lit(1)).alias("scans"),
        F.min(d).alias("min_seconds"),
        F.avg(d).alias("avg_seconds"),
        F.max(d).alias("max_seconds"),
    )


SCAN_DURATION_BY_REPOSITORY_SQL = """
WITH s AS (SELECT DISTINCT * FROM scan_history
           WHERE started_on IS NOT NULL AND ended_on IS NOT NULL AND ended_on >= started_on)
SELECT repository_id, count(*) AS scans,
       min(epoch_us(ended_on) - epoch_us(started_on)) / 1e6 AS min_seconds,
       avg(epoch_us(ended_on) - epoch_us(started_on)) / 1e6 AS avg_seconds,
       max(epoch_us(ended_on) - epoch_us(started_on)) / 1e6 AS max_seconds
FROM s GROUP BY 1
"""


def weekly_failure_rate_by_tenant(extracts: Extracts) -> DataFrame:
    """Share of finished scans (SUCCESS, FAIL, ABORT) that failed, per tenant and
    Sunday-based week. Scans are counted per (repository, week) before the ownership join."""
    finished = F.col("status").isin("SUCCESS", "FAIL", "ABORT")
    s = distinct_scans(extracts, "repository_id", "started_on", "status").where(
        F.col("started_on").isNotNull() & finished
    )
    per_repo = s.groupBy(
        "repository_id", week_start_sunday(F.to_date("started_on")).alias("week_start")
    ).agg(F.count(F.lit(1)).alias("finished"), F.count(F.when(failed(), 1)).alias("failed"))
    own = ownership(extracts).select("repository_id", "tenant_uid")
    out = per_repo.join(own, "repository_id").groupBy("tenant_uid", "week_start").agg(
        F.sum("finished").alias("finished"), F.sum("failed").alias("failed")
    )
    return out.select(
        "tenant_uid", "week_start", "finished", "failed",
        (F.col("failed") / F.col("finished")).alias("failure_rate"),
    )


WEEKLY_FAILURE_RATE_BY_TENANT_SQL = """
WITH s AS (SELECT DISTINCT * FROM scan_history
           WHERE started_on IS NOT NULL AND status IN ('SUCCESS', 'FAIL', 'ABORT')),
d AS (SELECT t.uid AS tenant_uid, CAST(timezone('UTC', s.started_on) AS DATE) AS day, s.status
      FROM s JOIN repositories r ON r.id = s.repository_id
      JOIN organizations o ON o.id = r.organization_id JOIN tenants t ON t.id = o.tenant_id)
SELECT tenant_uid, CAST(day - CAST(dayofweek(day) AS INTEGER) AS DATE) AS week_start,
       count(*) AS finished, count(*) FILTER (WHERE status = 'FAIL') AS failed,
       count(*) FILTER (WHERE status = 'FAIL') / count(*) AS failure_rate
FROM d GROUP BY 1, 2
"""


def top_failing_repositories(
    extracts: Extracts, k: int = 20, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """The k repositories with most failed scans in [start, end) (default: all time).

    Ties at the boundary go to the smaller repository id. Failures are counted per
    repository first; only the top k rows are ordered (per-partition top-k, then merge).
    """
    s = extracts["scan_history"].where(failed())
    if start is not None:
        s = s.where(F.col("started_on") >= F.lit(start.isoformat()).cast("timestamp"))
    if end is not None:
        s = s.where(F.col("started_on") < F.lit(end.isoformat()).cast("timestamp"))
    counts = s.groupBy("repository_id").agg(F.count(F.lit(1)).alias("failures"))
    top = counts.orderBy(F.desc("failures"), F.asc("repository_id")).limit(k)
    repos = extracts["repositories"].select(
        F.col("id").alias("repository_id"), F.col("uid").alias("repository_uid")
    )
    ranked = top.join(repos, "repository_id", "left")
    w = Window.orderBy(F.desc("failures"), F.asc("repository_id"))
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "repository_id", "repository_uid", "failures"
    )


TOP_FAILING_REPOSITORIES_SQL = """
WITH c AS (SELECT repository_id, count(*) AS failures FROM scan_history
           WHERE status = 'FAIL' GROUP BY 1),
r AS (SELECT row_number() OVER (ORDER BY failures DESC, repository_id) AS rank, * FROM c)
SELECT CAST(r.rank AS INTEGER) AS rank, r.repository_id, p.uid AS repository_uid, r.failures
FROM r LEFT JOIN repositories p ON p.id = r.repository_id WHERE r.rank <= 20
"""


def failed_step_counts(extracts: Extracts) -> DataFrame:
    """Failed scans per UTC month and step (the step text before its first line break or
    ':', white space trimmed)."""
    s = extracts["scan_history"].where(failed())
    head = F.split(F.col("current_step"), "[\\n:]", 2).getItem(0)
    step = F.regexp_replace(head, "^\\s+|\\s+$", "")
    return s.groupBy(
        F.trunc(F.to_date("started_on"), "month").alias("month"), step.alias("step")
    ).agg(F.count(F.lit(1)).alias("failures"))


FAILED_STEP_COUNTS_SQL = """
SELECT CAST(date_trunc('month', CAST(timezone('UTC', started_on) AS DATE)) AS DATE) AS month,
       regexp_replace(regexp_extract(current_step, '^[^\\n:]*'), '^\\s+|\\s+$', '', 'g') AS step,
       count(*) AS failures
FROM scan_history WHERE status = 'FAIL' GROUP BY 1, 2
"""


def stale_repositories(extracts: Extracts, cfg: RunConfig = DEFAULT_CONFIG, days: int = 30) -> DataFrame:
    """Live repositories with no scan started in [as_of - days, as_of]."""
    as_of, since = cfg.as_of_ts(), cfg.shifted(days=-days)
    st = F.col("started_on")
    per_repo = extracts["scan_history"].groupBy(F.col("repository_id")).agg(
        F.count(F.lit(1)).alias("scans"),
        F.max(F.when(st <= as_of, st)).alias("last_started"),
        F.count(F.when(st.between(since, as_of), 1)).alias("recent"),
    )
    repos = extracts["repositories"].where(~F.coalesce(F.col("is_deleted"), F.lit(False))).select(
        F.col("id").alias("repository_id"), F.col("uid").alias("repository_uid"), "organization_id"
    )
    return (
        repos.join(per_repo, "repository_id", "left")
        .where(F.coalesce(F.col("recent"), F.lit(0)) == 0)
        .select(
            "repository_id", "repository_uid", "organization_id", "last_started",
            F.coalesce(F.col("scans"), F.lit(0)).alias("scans"),
        )
    )


STALE_REPOSITORIES_SQL = """
WITH p AS (SELECT repository_id, count(*) AS scans,
                  max(started_on) FILTER (WHERE started_on <= TIMESTAMPTZ '2024-01-26 12:00:00+00') AS last_started,
                  count(*) FILTER (WHERE started_on BETWEEN TIMESTAMPTZ '2023-12-27 12:00:00+00'
                                                        AND TIMESTAMPTZ '2024-01-26 12:00:00+00') AS recent
           FROM scan_history GROUP BY 1)
SELECT r.id AS repository_id, r.uid AS repository_uid, r.organization_id, p.last_started,
       coalesce(p.scans, 0) AS scans
FROM repositories r LEFT JOIN p ON p.repository_id = r.id
WHERE NOT coalesce(r.is_deleted, false) AND coalesce(p.recent, 0) = 0
"""


def language_usage(extracts: Extracts) -> DataFrame:
    """Repositories and distinct scans per known language (0, 0 for unused languages)."""
    langs = extracts["codes"].where(F.col("kind") == "language").select(
        F.col("id").alias("language_id"), "name"
    )
    entries = extracts["repositories"].select(
        F.col("id").alias("repository_id"), F.explode("languages").alias("l")
    ).select("repository_id", "l.language_id").distinct()
    scans = distinct_scans(extracts, "repository_id").groupBy("repository_id").agg(
        F.count(F.lit(1)).alias("scans")
    )
    per_lang = (
        entries.join(F.broadcast(langs.select("language_id")), "language_id")
        .join(scans, "repository_id", "left")
        .groupBy("language_id")
        .agg(
            F.count(F.lit(1)).alias("repositories"),
            F.coalesce(F.sum("scans"), F.lit(0)).alias("scans"),
        )
    )
    return langs.join(per_lang, "language_id", "left").select(
        "language_id",
        "name",
        F.coalesce(F.col("repositories"), F.lit(0)).alias("repositories"),
        F.coalesce(F.col("scans"), F.lit(0)).cast("long").alias("scans"),
    )


LANGUAGE_USAGE_SQL = """
WITH langs AS (SELECT DISTINCT id AS language_id, name FROM codes WHERE kind = 'language'),
e AS (SELECT DISTINCT r.id AS repository_id, l.language_id
      FROM repositories r, unnest(r.languages) AS u(l)),
s AS (SELECT repository_id, count(*) AS scans FROM (SELECT DISTINCT * FROM scan_history) GROUP BY 1),
p AS (SELECT e.language_id, count(*) AS repositories, coalesce(sum(s.scans), 0) AS scans
      FROM e LEFT JOIN s ON s.repository_id = e.repository_id GROUP BY 1)
SELECT langs.language_id, langs.name, coalesce(p.repositories, 0) AS repositories,
       CAST(coalesce(p.scans, 0) AS BIGINT) AS scans
FROM langs LEFT JOIN p ON p.language_id = langs.language_id
"""


def dedupe_scan_history(extracts: Extracts) -> DataFrame:
    """One row per distinct scan history row with the number of stored copies."""
    s = extracts["scan_history"]
    return s.groupBy(*s.columns).agg(F.count(F.lit(1)).alias("copies"))


DEDUPE_SCAN_HISTORY_SQL = """
SELECT id, scan_id, repository_id, started_on, ended_on, current_step, status, is_completed,
       count(*) AS copies
FROM scan_history GROUP BY ALL
"""


def repository_language_trend(extracts: Extracts) -> DataFrame:
    """Repositories per known language and UTC month of their first full scan: how
    language adoption grows over time. First scans are one grouped minimum per
    repository; language entries repeated within a repository count once."""
    first = extracts["scan_history"].where(F.col("started_on").isNotNull()).groupBy("repository_id").agg(
        F.min("started_on").alias("first_scan")
    )
    langs = extracts["codes"].where(F.col("kind") == "language").select(
        F.col("id").alias("language_id"), F.col("name").alias("language")
    )
    entries = extracts["repositories"].select(
        F.col("id").alias("repository_id"), F.explode("languages.language_id").alias("language_id")
    ).distinct()
    return (
        entries.join(F.broadcast(langs), "language_id")
        .join(first, "repository_id")
        .groupBy("language_id", "language", F.trunc(F.to_date("first_scan"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("repositories"))
    )


REPOSITORY_LANGUAGE_TREND_SQL = """
WITH f AS (SELECT repository_id, min(started_on) AS first_scan FROM scan_history
           WHERE started_on IS NOT NULL GROUP BY 1),
e AS (SELECT DISTINCT id AS repository_id, unnest(languages).language_id AS language_id FROM repositories),
l AS (SELECT DISTINCT id AS language_id, name AS language FROM codes WHERE kind = 'language')
SELECT e.language_id, l.language,
       CAST(date_trunc('month', CAST(timezone('UTC', f.first_scan) AS DATE)) AS DATE) AS month,
       count(*) AS repositories
FROM e JOIN l USING (language_id) JOIN f USING (repository_id) GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------------- time windows
def rolling_failure_rate_24h(extracts: Extracts) -> DataFrame:
    """Failure rate over sliding 24-hour windows [s, s + 24h) advanced hourly.

    Starts are first counted per hour; each hourly count then contributes to the 24
    windows that contain its hour. The expansion applies to the hourly aggregate, never to
    scan rows.
    """
    hourly = (
        extracts["scan_history"].where(F.col("started_on").isNotNull())
        .groupBy(F.date_trunc("hour", "started_on").alias("hour"))
        .agg(F.count(F.lit(1)).alias("scans"), F.count(F.when(failed(), 1)).alias("failed"))
    )
    spread = hourly.select(
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("back"), "hour", "scans", "failed"
    ).select(
        (F.col("hour") - F.make_dt_interval(hours=F.col("back"))).alias("window_start"),
        "scans",
        "failed",
    )
    out = spread.groupBy("window_start").agg(
        F.sum("scans").alias("scans"), F.sum("failed").alias("failed")
    )
    return out.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 24 HOURS")).alias("window_end"),
        "scans",
        "failed",
        (F.col("failed") / F.col("scans")).alias("failure_rate"),
    )


ROLLING_FAILURE_RATE_24H_SQL = """
WITH h AS (SELECT timezone('UTC', date_trunc('hour', timezone('UTC', started_on))) AS hour, count(*) AS scans,
                  count(*) FILTER (WHERE status = 'FAIL') AS failed
           FROM scan_history WHERE started_on IS NOT NULL GROUP BY 1),
w AS (SELECT h.hour - b * INTERVAL 1 HOUR AS window_start, scans, failed
      FROM h, range(0, 24) AS t(b))
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end,
       CAST(sum(scans) AS BIGINT) AS scans, CAST(sum(failed) AS BIGINT) AS failed,
       sum(failed) / sum(scans) AS failure_rate
FROM w GROUP BY 1
"""


def scan_failure_anomalies(extracts: Extracts, baseline_days: int = 28, sigmas: float = 3.0) -> DataFrame:
    """Days whose failure count exceeds mean + 3 std of the previous 28 days.

    Daily counts are a small table (one row per day of history); missing days between the
    first and last start date count 0. The baseline window runs over that daily series.
    """
    s = extracts["scan_history"].where(F.col("started_on").isNotNull())
    daily = s.groupBy(F.to_date("started_on").alias("day")).agg(
        F.count(F.when(failed(), 1)).alias("failures")
    )
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    series = days.join(daily, "day", "left").select(
        "day", F.coalesce(F.col("failures"), F.lit(0)).alias("failures")
    )
    w = Window.orderBy("day")
    prior = w.rowsBetween(-baseline_days, -1)
    stats = series.select(
        "day",
        "failures",
        F.row_number().over(w).alias("n"),
        F.avg("failures").over(prior).alias("mean"),
        F.stddev_pop("failures").over(prior).alias("std"),
    )
    return stats.where(
        (F.col("n") > baseline_days)
        & (F.col("std") > 0)
        & (F.col("failures") > F.col("mean") + sigmas * F.col("std"))
    ).select(
        "day", "failures", "mean", "std",
        ((F.col("failures") - F.col("mean")) / F.col("std")).alias("z"),
    )


SCAN_FAILURE_ANOMALIES_SQL = """
WITH d AS (SELECT CAST(timezone('UTC', started_on) AS DATE) AS day,
                  count(*) FILTER (WHERE status = 'FAIL') AS failures
           FROM scan_history WHERE started_on IS NOT NULL GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
s AS (SELECT days.day, coalesce(d.failures, 0) AS failures FROM days LEFT JOIN d USING (day)),
st AS (SELECT day, failures, row_number() OVER (ORDER BY day) AS n,
              avg(failures) OVER (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS mean,
              stddev_pop(failures) OVER (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS std
       FROM s)
SELECT day, failures, mean, std, (failures - mean) / std AS z
FROM st WHERE n > 28 AND std > 0 AND failures > mean + 3 * std
"""


# --------------------------------------------------------------- per-repository sequences
def scan_gaps_per_repository(extracts: Extracts) -> DataFrame:
    """Longest and mean gap in hours between consecutive starts, per repository with at
    least two starts. The mean is (last - first) / (starts - 1)."""
    s = distinct_scans(extracts, "repository_id", "started_on").where(F.col("started_on").isNotNull())
    seq = previous_and_position(s, "repository_id", "started_on", ["id"])
    gap = hours_between("_prev_ts", "started_on")
    out = seq.groupBy("repository_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.max(gap).alias("max_gap_hours"),
        F.min("started_on").alias("first_start"),
        F.max("started_on").alias("last_start"),
    )
    return out.where(F.col("starts") >= 2).select(
        "repository_id",
        "starts",
        "max_gap_hours",
        (hours_between("first_start", "last_start") / (F.col("starts") - 1)).alias("avg_gap_hours"),
        "last_start",
    )


SCAN_GAPS_PER_REPOSITORY_SQL = """
WITH s AS (SELECT DISTINCT * FROM scan_history WHERE started_on IS NOT NULL),
g AS (SELECT repository_id, started_on,
             (epoch_us(started_on) - epoch_us(lag(started_on) OVER (PARTITION BY repository_id
                 ORDER BY started_on, id))) / 3.6e9 AS gap
      FROM s)
SELECT repository_id, count(*) AS starts, max(gap) AS max_gap_hours, avg(gap) AS avg_gap_hours,
       max(started_on) AS last_start
FROM g GROUP BY 1 HAVING count(*) >= 2
"""


def scan_sessions(extracts: Extracts, gap_minutes: int = 60) -> DataFrame:
    """Activity sessions per repository: a scan starting more than ``gap_minutes`` after
    the previous start opens a new session (an equal gap does not).

    One bucketed pass: within each (repository, hour) a window finds the previous start
    and the latest session opening so far; a per-hour summary (first and last start, the
    latest opening after the first row) decides with a window over hours whether each
    hour's first scan opens a session and which opening carries into later hours.
    """
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    s = with_bucket(
        distinct_scans(extracts, "repository_id", "started_on", "status").where(F.col("started_on").isNotNull()),
        "started_on",
    )
    w = Window.partitionBy("repository_id", BUCKET).orderBy("started_on", "id")
    prev = F.lag("started_on").over(w)
    rows = s.withColumn(
        "_open", F.when(prev.isNotNull() & (F.col("started_on") > prev + gap), F.col("started_on"))
    ).withColumn("_local", F.max("_open").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    per_bucket = rows.groupBy("repository_id", BUCKET).agg(
        F.min("started_on").alias("_first"), F.max("started_on").alias("_last"), F.max("_open").alias("_opens")
    )
    wb = Window.partitionBy("repository_id").orderBy(BUCKET)
    before = F.lag("_last").over(wb)
    hours = per_bucket.withColumn(
        "_first_opens", before.isNull() | (F.col("_first") > before + gap)
    ).withColumn(
        "_bucket_open", F.greatest("_opens", F.when(F.col("_first_opens"), F.col("_first")))
    ).select(
        "repository_id", BUCKET,
        F.when(F.col("_first_opens"), F.col("_first")).alias("_first_open"),
        F.max("_bucket_open").over(wb.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    marked = rows.join(hours, ["repository_id", BUCKET]).withColumn(
        "session_start", F.greatest("_local", "_first_open", "_carry")
    )
    return marked.groupBy("repository_id", "session_start").agg(
        F.max("started_on").alias("session_end"),
        F.count(F.lit(1)).alias("scans"),
        F.count(F.when(failed(), 1)).alias("failures"),
    )


SCAN_SESSIONS_SQL = """
WITH s AS (SELECT DISTINCT * FROM scan_history WHERE started_on IS NOT NULL),
p AS (SELECT *, lag(started_on) OVER (PARTITION BY repository_id ORDER BY started_on, id) AS prev FROM s),
m AS (SELECT *, sum(CASE WHEN prev IS NULL OR started_on > prev + INTERVAL 60 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY repository_id ORDER BY started_on, id ROWS UNBOUNDED PRECEDING) AS k
      FROM p)
SELECT repository_id, min(started_on) AS session_start, max(started_on) AS session_end,
       count(*) AS scans, count(*) FILTER (WHERE status = 'FAIL') AS failures
FROM m GROUP BY repository_id, k
"""


def failure_streaks(extracts: Extracts) -> DataFrame:
    """Longest run of consecutive failed scans per repository, when it began, and the run
    ending at the repository's latest scan.

    Every row is anchored to the latest non-failed scan at or before it, identified by its
    (started_on, id); failed rows sharing an anchor form one streak. The anchor is a
    running maximum computed per (repository, hour) with a carry from earlier hours, so
    streaks come from a grouped count rather than from walking a repository's history in
    one task. The current streak is the one anchored at the repository's last non-failed
    scan (every later scan failed), or 0 when no failure follows it.
    """
    s = distinct_scans(extracts, "repository_id", "started_on", "status").where(
        F.col("started_on").isNotNull()
    )
    ok = ~failed() | F.col("status").isNull()
    mark = F.struct(F.col("started_on").alias("t"), F.col("id").alias("i"))
    anchored = running_max(
        with_bucket(s, "started_on"), "repository_id", "started_on", ["id"], F.when(ok, mark), "_anchor"
    )
    streaks = (
        anchored.where(failed())
        .groupBy("repository_id", "_anchor")
        .agg(F.count(F.lit(1)).alias("len"), F.min("started_on").alias("first"))
    )
    last_ok = s.groupBy("repository_id").agg(F.max(F.when(ok, mark)).alias("_last_ok"))
    per_repo = streaks.join(last_ok, "repository_id").groupBy("repository_id").agg(
        F.max(F.struct(F.col("len"), (-F.unix_micros("first")).alias("neg"))).alias("b"),
        F.max(F.when(F.col("_anchor").eqNullSafe(F.col("_last_ok")), F.col("len"))).alias("cur"),
    )
    return per_repo.select(
        "repository_id",
        F.col("b.len").cast("int").alias("longest"),
        F.timestamp_micros(-F.col("b.neg")).alias("streak_start"),
        F.coalesce(F.col("cur"), F.lit(0)).cast("int").alias("current"),
    )


FAILURE_STREAKS_SQL = """
WITH s AS (SELECT DISTINCT * FROM scan_history WHERE started_on IS NOT NULL),
p AS (SELECT *, row_number() OVER (PARTITION BY repository_id ORDER BY started_on, id) AS pos FROM s),
a AS (SELECT *, coalesce(max(CASE WHEN status IS DISTINCT FROM 'FAIL' THEN pos END)
                   OVER (PARTITION BY repository_id ORDER BY pos ROWS UNBOUNDED PRECEDING), 0) AS anchor
      FROM p),
k AS (SELECT repository_id, anchor, count(*) AS len, min(started_on) AS first
      FROM a WHERE status = 'FAIL' GROUP BY 1, 2),
b AS (SELECT repository_id, len, first,
             row_number() OVER (PARTITION BY repository_id ORDER BY len DESC, first) AS r FROM k),
t AS (SELECT repository_id, count(*) AS n,
             coalesce(max(CASE WHEN status IS DISTINCT FROM 'FAIL' THEN pos END), 0) AS last_ok
      FROM p GROUP BY 1)
SELECT b.repository_id, CAST(b.len AS INTEGER) AS longest, b.first AS streak_start,
       CAST(t.n - t.last_ok AS INTEGER) AS current
FROM b JOIN t USING (repository_id) WHERE b.r = 1
"""


def peak_concurrent_scans(extracts: Extracts) -> DataFrame:
    """Most scans running at once on each UTC day, when that began, and the day's running time.

    A scan runs from its start up to, but not including, its end, and counts on every day it
    touches. Starts and ends are netted per instant first. Running totals go over one hour each;
    only the hours' own totals are carried through the day.
    """
    scans = extracts["scan_history"].select("id", "started_on", "ended_on").where("ended_on > started_on").dropDuplicates(["id"])
    day, until = F.to_date("started_on"), F.to_date(F.col("ended_on") - F.expr("interval 1 microsecond"))
    parts = scans.withColumn("day", F.explode(F.sequence(day, until))).select(
        "day", F.greatest("started_on", F.col("day").cast("timestamp")).alias("begin"),
        F.least("ended_on", F.date_add("day", 1).cast("timestamp")).alias("end"),
    )
    changes = parts.select("day", F.inline(F.array(
        F.struct(F.col("begin").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))
    ))).groupBy("day", "at").agg(F.sum("change").alias("change"))
    within = F.sum("change").over(Window.partitionBy("day", "hour").orderBy("at"))
    tops = changes.withColumn("hour", F.date_trunc("hour", "at")).withColumn("within", within).groupBy("day", "hour").agg(
        F.max("within").alias("top"), F.min_by("at", F.struct(-F.col("within"), "at")).alias("top_from"), F.sum("change").alias("net")
    )
    earlier = Window.partitionBy("day").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    peaks = tops.withColumn("running", F.col("top") + F.coalesce(F.sum("net").over(earlier), F.lit(0))).groupBy("day").agg(
        F.max("running").alias("peak"), F.min_by("top_from", F.struct(-F.col("running"), "top_from")).alias("peak_from")
    )
    hours = parts.groupBy("day").agg((F.sum(F.unix_micros("end") - F.unix_micros("begin")) / 3.6e9).alias("busy_hours"))
    return peaks.join(hours, "day")


def repository_scan_retention(extracts: Extracts) -> DataFrame:
    """Share of each monthly cohort of repositories that is still scanned in later months.

    A repository belongs to the month of its first scan.
    """
    months = extracts["scan_history"].where("started_on is not null and repository_id is not null").select(
        "repository_id", F.trunc("started_on", "month").alias("month")
    ).distinct()
    cohorts = months.groupBy("repository_id").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("repositories"))
    active = months.join(cohorts, "repository_id").groupBy(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_since")
    ).agg(F.count("*").alias("active"))
    return active.join(sizes, "cohort").select(
        "cohort", "months_since", "repositories", "active", (F.col("active") / F.col("repositories")).alias("active_share")
    )


REPOSITORY_SCAN_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT repository_id, date_trunc('month', timezone('UTC', started_on)) AS month
           FROM scan_history WHERE started_on IS NOT NULL AND repository_id IS NOT NULL),
c AS (SELECT repository_id, min(month) AS cohort FROM m GROUP BY 1),
n AS (SELECT cohort, count(*) AS repositories FROM c GROUP BY 1)
SELECT CAST(cohort AS DATE) AS cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       repositories, count(*) AS active, count(*) / repositories AS active_share
FROM m JOIN c USING (repository_id) JOIN n USING (cohort) GROUP BY 1, 2, 3
"""


# ------------------------------------------------------------------------ approximate
def approx_daily_active_repositories(extracts: Extracts, precision: int = 14) -> DataFrame:
    """Estimated distinct repositories and exact scan rows per UTC day.

    Distinct repositories come from a HyperLogLog sketch with 2^precision registers, which
    merges map-side: a busy day costs one small sketch per task.
    """
    s = extracts["scan_history"].where(F.col("started_on").isNotNull())
    return s.groupBy(F.to_date("started_on").alias("day")).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("repository_id", F.lit(precision))), F.lit(0)).alias("repositories"),
        F.count(F.lit(1)).alias("scans"),
    )


def approx_scan_duration_quantiles(extracts: Extracts, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile scan duration (seconds) per UTC month,
    with the exact number of scans. Quantile sketches (rank error about 1/accuracy) merge
    map-side."""
    s = distinct_scans(extracts, "started_on", "ended_on").where(
        F.col("started_on").isNotNull()
        & F.col("ended_on").isNotNull()
        & (F.col("ended_on") >= F.col("started_on"))
    )
    d = seconds_between("started_on", "ended_on")
    q = F.percentile_approx(d, [0.5, 0.9, 0.99], accuracy)
    out = s.groupBy(F.trunc(F.to_date("started_on"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("scans"), q.alias("q")
    )
    return out.select(
        "month", "scans",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


# ------------------------------------------------------------------------------ runners
def _run(fn):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        use_utc(spark)
        return fn(Extracts(spark, source_dir))

    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = f"{fn.__name__} over the extracts in ``source_dir``."
    return run


run_daily_scan_status_counts = _run(daily_scan_status_counts)
run_hourly_scan_load = _run(hourly_scan_load)
run_scan_duration_by_repository = _run(scan_duration_by_repository)
run_weekly_failure_rate_by_tenant = _run(weekly_failure_rate_by_tenant)
run_top_failing_repositories = _run(top_failing_repositories)
run_failed_step_counts = _run(failed_step_counts)
run_stale_repositories = _run(stale_repositories)
run_language_usage = _run(language_usage)
run_repository_language_trend = _run(repository_language_trend)
run_rolling_failure_rate_24h = _run(rolling_failure_rate_24h)
run_scan_failure_anomalies = _run(scan_failure_anomalies)
run_scan_gaps_per_repository = _run(scan_gaps_per_repository)
run_scan_sessions = _run(scan_sessions)
run_failure_streaks = _run(failure_streaks)
run_peak_concurrent_scans = _run(peak_concurrent_scans)
run_repository_scan_retention = _run(repository_scan_retention)
run_approx_daily_active_repositories = _run(approx_daily_active_repositories)
run_approx_scan_duration_quantiles = _run(approx_scan_duration_quantiles)


def run_dedupe_scan_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the de-duplicated scan history to a new folder under the shared folder and
    return it as read back."""
    use_utc(spark)
    path = new_work_dir(spark, "dedupe_scan_history")
    dedupe_scan_history(Extracts(spark, source_dir)).write.parquet(path)
    return spark.read.parquet(path)
