"""Data-quality reports over landed user data.

Both reports group by keys that can be badly skewed (one shared account holds
a tenth of all lines), so each aggregates in two phases whose first phase runs
map-side: no task ever holds all rows of a hot key, and no group is collected
into a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.times import utc_date
from rowsmith.sources.json_lines import is_blank
from rowsmith.sources.tables import landed_lines, user_rows

# SQL stating the expected result of each report (run in DuckDB).

USER_NAME_SPELLINGS_SQL = """
WITH per_name AS (
  SELECT id, name, count(*) AS n FROM user_rows WHERE id IS NOT NULL GROUP BY id, name
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY name IS NULL, n DESC, name) AS r FROM per_name
)
SELECT id,
       CAST(sum(n) AS BIGINT) AS records,
       CAST(count(name) AS BIGINT) AS spellings,
       max(CASE WHEN r = 1 THEN name END) AS usual_name
FROM ranked GROUP BY id
"""

LATE_FILES_SQL = """
WITH files AS (
  SELECT file_name, min(landed_at) AS first_landed, count(*) AS lines
  FROM user_json GROUP BY file_name
), dated AS (
  SELECT *, CAST(regexp_extract(file_name, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS named_day
  FROM files
)
SELECT file_name, named_day, CAST(lines AS BIGINT) AS lines,
       CAST(date_diff('day', named_day, CAST(timezone('UTC', first_landed) AS DATE)) AS INTEGER) AS days_late
FROM dated
WHERE date_diff('day', named_day, CAST(timezone('UTC', first_landed) AS DATE)) >= 2
"""


RESENT_LINES_SQL = """
SELECT value, CAST(count(*) AS BIGINT) AS copies, min(line_id) AS first_line_id,
       max(line_id) AS last_line_id, CAST(count(DISTINCT file_name) AS BIGINT) AS files
FROM user_json
WHERE trim(value, ' ' || chr(9) || chr(10) || chr(13)) <> ''
GROUP BY value HAVING count(*) > 1
"""


def name_spellings(users: DataFrame) -> DataFrame:
    """Per user id: records, distinct non-null spellings of the name, and the
    usual spelling (most records; ties go to the smallest in code-point order).

    Phase one counts (id, name) pairs with a map-side partial aggregate, so the
    hot id is spread over all tasks by its names. Phase two reduces each id's
    pairs with sum, count and max over (count, name), which also combine
    map-side; nothing is gathered into a list.
    """
    pairs = users.where(F.col("id").isNotNull()).groupBy("id", "name").agg(
        F.count(F.lit(1)).alias("n")
    )
    # The smallest (-count, name) is the most frequent spelling, ties going to
    # the smaller name; min over a struct combines map-side like any aggregate.
    usual = F.min(
        F.when(F.col("name").isNotNull(), F.struct((-F.col("n")).alias("k"), F.col("name")))
    )
    per_id = pairs.groupBy("id").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count("name").cast("bigint").alias("spellings"),
        usual.alias("usual"),
    )
    return per_id.select("id", "records", "spellings", F.col("usual.name").alias("usual_name"))


def user_name_spellings(spark: SparkSession, base: str) -> DataFrame:
    """How many ways each user's name is spelled, and the usual spelling."""
    return name_spellings(user_rows(spark, base))


def late_files(spark: SparkSession, base: str) -> DataFrame:
    """Landed files whose first line arrived two or more days after the date in
    the file's name: file_name, named_day, lines, days_late.

    One row per file after a map-side partial aggregate on the file name (a
    file holds a few thousand lines), so only per-file partial rows shuffle.
    """
    lines = landed_lines(spark, base).select("file_name", "landed_at")
    files = lines.groupBy("file_name").agg(
        F.min("landed_at").alias("first_landed"), F.count(F.lit(1)).alias("lines")
    )
    named_day = F.try_to_date(F.regexp_extract("file_name", r"dt=(\d{4}-\d{2}-\d{2})", 1))
    dated = files.select(
        "file_name",
        named_day.alias("named_day"),
        F.col("lines").cast("bigint").alias("lines"),
        F.datediff(utc_date("first_landed"), named_day).cast("int").alias("days_late"),
    )
    return dated.where(F.col("days_late") >= 2)


def resent_lines(spark: SparkSession, base: str) -> DataFrame:
    """Non-blank line texts that landed more than once: value, copies,
    first_line_id, last_line_id and the number of files they came in.

    Lines are grouped by their text, counted per file first: each task sends one
    row for all copies that it read of a text from a file.
    """
    lines = landed_lines(spark, base).select("line_id", "file_name", "value").where(~is_blank("value"))
    per_file = lines.groupBy("value", "file_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_id").alias("first"), F.max("line_id").alias("last")
    )
    return (
        per_file.groupBy("value")
        .agg(
            F.sum("n").cast("bigint").alias("copies"),
            F.min("first").alias("first_line_id"),
            F.max("last").alias("last_line_id"),
            F.count("file_name").cast("bigint").alias("files"),
        )
        .where(F.col("copies") > 1)
    )
