"""User accounts from landed JSON lines: who they are now, who they were, who belongs together, who has to go.

One shared account may be on a tenth of all lines, so no job brings an account's
lines together in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.components import components
from rowsmith.operators.projections import INTEGRAL_RANGES
from rowsmith.operators.runs import number_runs
from rowsmith.operators.validation import accepted_lines
from rowsmith.plans.landed import LANDED_VALIDATION_CTE
from rowsmith.session import checkpoint, new_dir
from rowsmith.sinks.line_files import write_line_files
from rowsmith.sinks.tables import commit_tables, is_committed, read_committed
from rowsmith.sources.json_lines import is_blank, parse_variants, typed_value
from rowsmith.sources.tables import landed_lines

# SQL stating the expected result of each job (run in DuckDB).

VALID_LINES_CTE = LANDED_VALIDATION_CTE + """
, valid AS (
  SELECT CAST(c.id AS INTEGER) AS id, c.name, c.age, c.line_id, u.landed_at AT TIME ZONE 'UTC' AS landed_at
  FROM checked c JOIN user_json u USING (line_id) WHERE c.reason IS NULL
)
"""

CURRENT_USERS_SQL = VALID_LINES_CTE + """
SELECT id, name, age, line_id, landed_at FROM valid
QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, line_id DESC) = 1
"""

USER_VERSIONS_SQL = VALID_LINES_CTE + """
, marked AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND lag(name) OVER w IS NOT DISTINCT FROM name
                  AND lag(age) OVER w IS NOT DISTINCT FROM age THEN 0 ELSE 1 END AS starts
  FROM valid WINDOW w AS (PARTITION BY id ORDER BY landed_at, line_id)
), numbered AS (
  SELECT *, CAST(sum(starts) OVER (PARTITION BY id ORDER BY landed_at, line_id) AS BIGINT) AS version FROM marked
), versions AS (
  SELECT id, version, any_value(name) AS name, any_value(age) AS age, min(landed_at) AS valid_from, count(*) AS lines
  FROM numbered GROUP BY id, version
)
SELECT id, version, name, age, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to, lines
FROM versions
"""


def update_current_users(spark: SparkSession, root: str, lines: DataFrame) -> DataFrame:
    """Bring the table of current users under ``root`` up to date with ``lines``, and return it.

    It holds each user's latest valid line, by landed_at and then line_id. As the
    latest of all lines is the latest of any groups' latest ones, runs may take the
    lines in any order and more than once. Each run commits a whole new version.
    """
    latest = accepted_lines(lines, ("line_id", "landed_at"))
    if is_committed(spark, root):
        latest = latest.unionByName(read_committed(spark, root, "current_users"))
    latest = latest.groupBy("id").agg(F.max(F.struct("landed_at", "line_id", "name", "age")).alias("line"))
    table = latest.select("id", *[F.col(f"line.{c}").alias(c) for c in ("name", "age", "line_id", "landed_at")])
    commit_tables(spark, root, {"current_users": table})
    return read_committed(spark, root, "current_users")


def current_users(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Each user's latest valid record: id, name, age, and the line it came from."""
    return update_current_users(spark, out or new_dir(spark, "current_users"), landed_lines(spark, base))


def versions(lines: DataFrame) -> DataFrame:
    """Every version of each user's name and age, with the time from which and until which it held.

    A version starts where the name or age differs from that of the line before, and
    ends where the next one starts.
    """
    same = lambda before, line: before["name"].eqNullSafe(line["name"]) & before["age"].eqNullSafe(line["age"])
    lines = accepted_lines(lines, ("line_id", "landed_at"))
    found = number_runs(lines, "id", ["landed_at", "line_id"], ["name", "age"], same, firsts=True)
    return found.select(
        "id", F.col("run").alias("version"), "name", "age",
        F.col("landed_at").alias("valid_from"), F.col("next").alias("valid_to"), F.col("length").alias("lines"),
    )


def user_versions(spark: SparkSession, base: str) -> DataFrame:
    """The history of every user: id, version, name, age, valid_from, valid_to, lines."""
    return versions(landed_lines(spark, base))


def _int_id(parsed: str) -> Column:
    """The id of a parsed line, if it is a JSON integer within INT."""
    number = typed_value(F.col(parsed)["id"], "bigint")
    return F.when(number.between(*INTEGRAL_RANGES["int"]), number.cast("int"))


def linked_accounts(lines: DataFrame) -> DataFrame:
    """Accounts that share an e-mail address, directly or through others: id, group_id, group_size.

    Spaces around an address and the case of A to Z don't matter. Each account is linked
    to the smallest one with the same address, so an address that very many share gives
    one link for each of them.
    """
    parsed = lines.where(~is_blank("value")).select(parse_variants(F.col("value"), ["id", "email"]).alias("p"))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    email = F.translate(F.trim(typed_value(F.col("p.email"), "string")), capitals, capitals.lower())
    pairs = checkpoint(parsed.select(_int_id("p").alias("id"), email.alias("email")).distinct())
    pairs = pairs.where("id is not null and email != ''")
    least = pairs.groupBy("email").agg(F.min("id").alias("least"))
    found = components(pairs.join(least, "email").select(F.col("id").alias("a"), F.col("least").alias("b")))
    ids = pairs.select("id").distinct().join(found, F.col("id") == F.col("node"), "left")
    ids = checkpoint(ids.select("id", F.coalesce("component", "id").alias("group_id")))
    return ids.join(ids.groupBy("group_id").agg(F.count("*").alias("group_size")), "group_id").select("id", "group_id", "group_size")


def user_linked_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Groups of accounts that belong together by their addresses."""
    return linked_accounts(landed_lines(spark, base))


KEPT, REVIEW = "kept", "review"


def erase_users(lines: DataFrame, requests: DataFrame, root: str) -> DataFrame:
    """Erase the users in ``requests`` (a column of ids) from landed lines, and return the lines that are kept.

    Under ``root``, the kept lines are written to ``files`` under their file names, and
    those without a readable id, which may belong to anyone, to the table ``review``.
    A readable id is a JSON integer, or a string that holds nothing but one. Blank lines
    are dropped. A rerun writes the same files again and commits a new version of the tables.
    """
    spark = lines.sparkSession
    columns = ["line_id", "file_name", "line_no", "value"]
    parsed = lines.where(~is_blank("value")).select(*columns, parse_variants(F.col("value"), ["id"])["id"].alias("p"))
    text = typed_value(F.col("p"), "string")
    number = F.coalesce(typed_value(F.col("p"), "bigint"), F.when(text.rlike(r"\A-?(0|[1-9][0-9]*)\z"), text.try_cast("bigint")))
    # Lines without an id get a key of their own, so that they don't meet in one task of the join.
    key = F.coalesce(number.cast("string"), F.concat(F.lit("line "), F.col("line_id")))
    lines = parsed.select(*columns, key.alias("key"))
    asked = requests.select(F.col(requests.columns[0]).cast("string").alias("key")).where("key is not null").distinct()
    left = lines.join(asked, "key", "left_anti")
    left = left.select(*columns, F.when(F.col("key").startswith("line "), REVIEW).otherwise(KEPT).alias("outcome"))
    commit_tables(spark, root, {"lines": left}, partition_by={"lines": ["outcome"]})
    stored = read_committed(spark, root, "lines")
    kept = stored.where(F.col("outcome") == KEPT).select(*columns)
    write_line_files(kept, f"{root}/files")
    return kept


def lines_for_review(spark: SparkSession, root: str) -> DataFrame:
    """The lines that an erasure under ``root`` has set aside."""
    return read_committed(spark, root, "lines").where(F.col("outcome") == REVIEW).drop("outcome")
