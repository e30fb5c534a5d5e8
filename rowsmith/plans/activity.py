"""How users come, stay and return: growth by day, retention by week, sessions of events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.functions.times import monday, utc_date
from rowsmith.operators.runs import number_runs
from rowsmith.operators.validation import accepted_lines
from rowsmith.plans.accounts import VALID_LINES_CTE
from rowsmith.sources.tables import landed_lines, read_table

# SQL stating the expected result of each job (run in DuckDB).

DAILY_GROWTH_SQL = VALID_LINES_CTE + """
, days AS (SELECT DISTINCT id, CAST(landed_at AS DATE) AS day FROM valid),
firsts AS (SELECT *, day = min(day) OVER (PARTITION BY id) AS is_new FROM days),
per_day AS (SELECT day, count(*) AS active_users, count(*) FILTER (is_new) AS new_users FROM firsts GROUP BY day)
SELECT *, CAST(sum(new_users) OVER (ORDER BY day) AS BIGINT) AS total_users FROM per_day
"""

RETENTION_SQL = VALID_LINES_CTE + """
, weeks AS (SELECT DISTINCT id, CAST(date_trunc('week', landed_at) AS DATE) AS week FROM valid),
cohorts AS (SELECT *, min(week) OVER (PARTITION BY id) AS cohort_week FROM weeks)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later,
       (SELECT count(DISTINCT id) FROM cohorts c WHERE c.cohort_week = cohorts.cohort_week) AS cohort_users,
       count(*) AS active_users
FROM cohorts GROUP BY cohort_week, week
"""

SESSIONS_SQL = """
WITH marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS events,
       count(DISTINCT event_id) FILTER (event_type = 'purchase') AS purchases
FROM numbered GROUP BY user_id, session
"""


def _active_in(lines: DataFrame, period: Column) -> DataFrame:
    """id, first and period: one row for each period in which a user has a valid line. ``period`` reads landed_at.

    A user's periods are gathered as a set, which is as small as the calendar however many lines there are."""
    active = accepted_lines(lines, ("landed_at",)).select("id", period.alias("period"))
    periods = active.groupBy("id").agg(F.collect_set("period").alias("periods"))
    return periods.select("id", F.array_min("periods").alias("first"), F.explode("periods").alias("period"))


def daily_growth(lines: DataFrame) -> DataFrame:
    """For each UTC day: active users, new users and all users known so far."""
    days = _active_in(lines, utc_date("landed_at")).groupBy(F.col("period").alias("day"))
    days = days.agg(F.count("*").alias("active_users"), F.count_if(F.col("first") == F.col("period")).alias("new_users"))
    # One row for each day of the calendar is left.
    return days.withColumn("total_users", F.sum("new_users").over(Window.orderBy("day")))


def retention(lines: DataFrame) -> DataFrame:
    """For each week's new users: how many of them are active in it and in each later week."""
    weeks = _active_in(lines, monday(utc_date("landed_at"))).groupBy("first", "period").agg(F.count("*").alias("active_users"))
    cohort = F.max(F.when(F.col("first") == F.col("period"), F.col("active_users"))).over(Window.partitionBy("first"))
    later = (F.datediff("period", "first") / 7).cast("int")
    return weeks.select(F.col("first").alias("cohort_week"), later.alias("weeks_later"), cohort.alias("cohort_users"), "active_users")


def sessions(events: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """Sessions of each user's events: they end where more than ``pause`` passes until the next event."""
    events = events.where("user_id is not null and ts is not null").select("user_id", "ts", "event_id", "event_type")
    near = lambda before, event: event["ts"] <= before["ts"] + F.expr(f"INTERVAL '{pause.split()[0]}' {pause.split()[1]}")
    rows = number_runs(events, "user_id", ["ts"], ["ts"], near)
    bought = F.max(F.coalesce(F.col("event_type") == "purchase", F.lit(False)).cast("int"))
    # Events are told apart before they are counted, so that a long session is no single group.
    each = rows.groupBy("user_id", "run", "event_id").agg(F.min("ts").alias("first"), F.max("ts").alias("last"), bought.alias("bought"))
    found = each.groupBy("user_id", "run").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.count("event_id").alias("events"), F.sum("bought").alias("purchases")
    )
    return found.drop("run")


def user_daily_growth(spark: SparkSession, base: str) -> DataFrame:
    """Active, new and known users by day."""
    return daily_growth(landed_lines(spark, base))


def user_retention(spark: SparkSession, base: str) -> DataFrame:
    """How many of each week's new users are active in later weeks."""
    return retention(landed_lines(spark, base))


def user_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Sessions in table ``events``, with their events and purchases."""
    return sessions(read_table(spark, base, "events"))
