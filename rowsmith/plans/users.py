"""Jobs over scanned user records (table ``user_rows``: age, id, name).

Row-preserving jobs are single projections in the scan's stage. Aggregates
fold each partition map-side and shuffle only one small state per partition.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from rowsmith.functions.registry import register_prefix_function, register_python_function
from rowsmith.functions.text import joined_line, prefixed
from rowsmith.operators.aggregates import MergeableAggregate, mean_state, register_aggregate
from rowsmith.operators.preview import ranked_preview
from rowsmith.operators.projections import bind_record, select_columns
from rowsmith.sources.tables import user_rows

# The typed record users are bound to: id narrows to INT, age becomes text.
USER_RECORD_TYPED = {"id": "int", "name": "string", "age": "string"}

# ---------------------------------------------------------------------------
# SQL stating the expected result of each job (run in DuckDB) over ``user_rows``.

USER_COLUMNS_SQL = "SELECT id, name, age FROM user_rows"

USER_ID_NAME_SQL = "SELECT id, name FROM user_rows"

USER_TYPED_RECORDS_SQL = (
    "SELECT CAST(id AS INTEGER) AS id, name, CAST(age AS VARCHAR) AS age FROM user_rows"
)

USER_MEAN_AGE_SQL = (
    "SELECT CAST(sum(CAST(age AS HUGEINT)) // count(age) AS BIGINT) AS avg_age FROM user_rows"
)

USER_AGE_STATE_SQL = """
SELECT CAST(coalesce(sum(CAST(age AS HUGEINT)), 0) AS DECIMAL(38,0)) AS total,
       count(age) AS count,
       CAST(sum(CAST(age AS HUGEINT)) // count(age) AS BIGINT) AS avg_age
FROM user_rows
"""

USER_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id NULLS FIRST, age NULLS FIRST, name NULLS FIRST) AS INTEGER) AS rank,
  CASE WHEN length(c_age) > 20 THEN substr(c_age, 1, 17) || '...' ELSE c_age END AS age,
  CASE WHEN length(c_id) > 20 THEN substr(c_id, 1, 17) || '...' ELSE c_id END AS id,
  CASE WHEN length(c_name) > 20 THEN substr(c_name, 1, 17) || '...' ELSE c_name END AS name
FROM (
  SELECT id, age, name, coalesce(CAST(age AS VARCHAR), 'null') AS c_age,
         coalesce(CAST(id AS VARCHAR), 'null') AS c_id, coalesce(name, 'null') AS c_name
  FROM user_rows ORDER BY id NULLS FIRST, age NULLS FIRST, name NULLS FIRST LIMIT 20
)
"""

USER_RECORD_LINES_SQL = """
SELECT coalesce(CAST(id AS VARCHAR), 'null') || ',' || coalesce(name, 'null') || ',' ||
       coalesce(CAST(age AS VARCHAR), 'null') AS line
FROM user_rows
"""

USER_LONGEST_NAME_SQL = """
SELECT name AS longest_name FROM user_rows WHERE name IS NOT NULL
ORDER BY length(name) DESC, name LIMIT 1
"""

USER_PREFIXED_SQL = (
    "SELECT id, 'Name:' || coalesce(name, 'null') AS prefixed, age FROM user_rows"
)

# ---------------------------------------------------------------------------
# Building blocks over any DataFrame of user records


def prefixed_names(users: DataFrame, label: str = "Name:") -> DataFrame:
    """id and the name with ``label`` in front ('Name:null' for a null name)."""
    return users.select("id", prefixed("name", label).alias("prefixed"))


def mean_age(users: DataFrame) -> DataFrame:
    """One row: the exact mean of non-null ages truncated toward zero, as avg_age."""
    return mean_state(users, "age").select(F.col("mean").alias("avg_age"))


# ---------------------------------------------------------------------------
# Jobs


def select_user_columns(spark: SparkSession, base: str) -> DataFrame:
    """Scanned users reordered as id, name, age."""
    return select_columns(user_rows(spark, base), ["id", "name", "age"])


def view_replace(spark: SparkSession, base: str) -> DataFrame:
    """Register view ``user`` over all columns, replace it by the projection to
    id and name under the same name, then answer ``SELECT * FROM user``."""
    users = user_rows(spark, base)
    users.createOrReplaceTempView("user")
    spark.sql("SELECT id, name FROM user").createOrReplaceTempView("user")
    return spark.sql("SELECT * FROM user")


def typed_records(spark: SparkSession, base: str) -> DataFrame:
    """Users bound by column name to (id INT, name STRING, age STRING); an id
    outside INT fails the job, a missing record column is an error naming it."""
    return bind_record(user_rows(spark, base), USER_RECORD_TYPED)


def user_mean_age(spark: SparkSession, base: str) -> DataFrame:
    """Whole-table mean age as BIGINT, from an exact total and count."""
    return mean_age(user_rows(spark, base))


def age_state(spark: SparkSession, base: str) -> DataFrame:
    """The mergeable (total, count) state of all ages and its finished mean.

    Each partition folds into one partial state, the states merge after a
    single-row exchange, and the finish is an expression: total, count, avg_age.
    """
    state = mean_state(user_rows(spark, base), "age")
    return state.select("total", "count", F.col("mean").alias("avg_age"))


def user_preview(spark: SparkSession, base: str) -> DataFrame:
    """The first 20 users by id, age, name (nulls first), ranked from 1, each
    cell as text shortened past 20 characters."""
    order = [F.col(c).asc_nulls_first() for c in ("id", "age", "name")]
    return ranked_preview(user_rows(spark, base), order, ["age", "id", "name"])


def record_lines(spark: SparkSession, base: str) -> DataFrame:
    """Each user as one unquoted 'id,name,age' line."""
    return user_rows(spark, base).select(joined_line(["id", "name", "age"]).alias("line"))


def prefixed_users(spark: SparkSession, base: str) -> DataFrame:
    """Users as view ``user`` with ``prefix_name`` registered:
    ``SELECT id, prefix_name(name) AS prefixed, age FROM user``."""
    user_rows(spark, base).createOrReplaceTempView("user")
    register_prefix_function(spark, "prefix_name")
    return spark.sql("SELECT id, prefix_name(name) AS prefixed, age FROM user")


def name_key(name: str | None) -> str | None:
    """A spelling-insensitive key for a name: Unicode NFC, white space trimmed
    and collapsed, case folded. Users type the same name in many ways."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFC", name).split()).casefold()


def registered_scalar_function(spark: SparkSession, base: str) -> DataFrame:
    """Register the Python function ``nameKey`` with a return type and call it
    from SQL: id, name and the name's key for every user."""
    user_rows(spark, base).createOrReplaceTempView("user")
    register_python_function(spark, "nameKey", name_key, StringType())
    return spark.sql("SELECT id, name, nameKey(name) AS name_key FROM user")


class LongestName(MergeableAggregate):
    """The longest name (most code points; ties go to the smallest in code-point
    order); null when there is no name."""

    state_schema = StructType(
        [StructField("best", StringType()), StructField("length", IntegerType())]
    )
    result_type = StringType()

    def zero(self) -> dict:
        return {"best": None, "length": -1}

    def reduce(self, state: dict, values: pa.Array) -> dict:
        values = pc.drop_null(values)
        if len(values) == 0:
            return state
        lengths = pc.utf8_length(values)
        longest = pc.max(lengths).as_py()
        best = pc.min(pc.filter(values, pc.equal(lengths, longest))).as_py()
        return self.merge(state, {"best": best, "length": longest})

    def merge(self, a: dict, b: dict) -> dict:
        if a["best"] is None:
            return b
        if b["best"] is None:
            return a
        # Python compares strings by code point, as the tie rule asks.
        longer = b["length"] > a["length"]
        if longer or (b["length"] == a["length"] and b["best"] < a["best"]):
            return b
        return a

    def finish(self, state: dict) -> str | None:
        return state["best"]


def registered_aggregate_function(spark: SparkSession, base: str) -> DataFrame:
    """Make the ``LongestName`` aggregate callable by name in SQL and find the
    longest user name, all in SQL.

    ``longestName_fold`` folds each input partition of the view into one state
    in the scan's tasks, and ``longestName_merge`` merges those states and
    finishes, so only one small state per partition reaches the final task.
    """
    register_aggregate(spark, "longestName", LongestName())
    user_rows(spark, base).createOrReplaceTempView("user")
    return spark.sql(
        "SELECT longestName_merge(best, length) AS longest_name "
        "FROM longestName_fold(TABLE(SELECT name FROM user))"
    )
