"""Jobs over landed user JSON lines (table ``user_json``).

Every job reads the landed lines, parses each non-blank line once under the
user record schema (``rowsmith.sources.json_lines``) and works on the records.
Parsing is a narrow step: it runs in the scan's tasks and scales with the
input's splits, so no job here shuffles raw lines unless it must group them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.registry import register_prefix_function
from rowsmith.functions.text import joined_line, row_text
from rowsmith.operators.aggregates import IntegerMean, register_aggregate
from rowsmith.operators.preview import CELL_WIDTH, PREVIEW_ROWS, first_by_key, text_cells
from rowsmith.operators.projections import bindable, field_at, select_columns
from rowsmith.operators.validation import (
    ACCEPTED,
    REJECTED,
    accepted,
    rejected,
    validated_lines,
    with_outcome,
)
from rowsmith.session import new_dir
from rowsmith.sinks.callbacks import FileRecorder, deliver, read_recorded
from rowsmith.sinks.tables import commit_tables, read_committed
from rowsmith.sinks.text import read_text_folder, write_text_folder
from rowsmith.sources.json_lines import (
    infer_schema_table,
    is_blank,
    scan_inferred,
    user_records,
)
from rowsmith.sources.tables import landed_lines

# ---------------------------------------------------------------------------
# SQL stating the expected result of the landed-line jobs (run in DuckDB). ``user_json`` is the landed
# table. DuckDB's JSON reader accepts a trailing comma before a closing
# bracket, which strict JSON does not, so such lines are treated as malformed
# explicitly.

LANDED_RECORDS_CTE = r"""
WITH lines AS (
  SELECT line_id, file_name, line_no, value,
         CASE WHEN json_valid(value) AND NOT regexp_matches(value, ',\s*[}\]]')
              THEN CAST(value AS JSON) END AS doc
  FROM user_json
  WHERE trim(value, ' ' || chr(9) || chr(10) || chr(13)) <> ''
), records AS (
  SELECT line_id, file_name, line_no, value, doc,
    CASE WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.age') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(doc->>'$.age' AS BIGINT) END AS age,
    CASE WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(doc->>'$.id' AS BIGINT) END AS id,
    CASE WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.name') = 'VARCHAR'
         THEN doc->>'$.name' END AS name
  FROM lines
)
"""

LANDED_USERS_SQL = LANDED_RECORDS_CTE + "SELECT line_id, age, id, name FROM records"

LANDED_AGES_SQL = LANDED_RECORDS_CTE + "SELECT age FROM records"

LANDED_RECORD_COLUMNS_SQL = LANDED_RECORDS_CTE + "SELECT age, id, name FROM records"

LANDED_AGES_AS_INT_SQL = (
    LANDED_RECORDS_CTE + "SELECT line_id, TRY_CAST(age AS INTEGER) AS age_int FROM records"
)

LANDED_PREFIXED_NAMES_SQL = (
    LANDED_RECORDS_CTE
    + "SELECT line_id, 'Name:' || coalesce(name, 'null') AS prefixed FROM records"
)

LANDED_PREFIXED_NAME_LINES_SQL = (
    LANDED_RECORDS_CTE
    + "SELECT unnest(string_split('Name:' || coalesce(name, 'null'), chr(10))) AS value FROM records"
)

LANDED_ROW_TEXTS_SQL = (
    LANDED_RECORDS_CTE
    + "SELECT line_id, '[' || coalesce(CAST(age AS VARCHAR), 'null') || ',' || "
    "coalesce(CAST(id AS VARCHAR), 'null') || ',' || coalesce(name, 'null') || ']' AS line "
    "FROM records"
)

LANDED_MEAN_AGE_SQL = (
    LANDED_RECORDS_CTE
    + "SELECT CAST(sum(CAST(age AS HUGEINT)) // count(age) AS BIGINT) AS avg_age FROM records"
)

LANDED_COLUMNS_PREVIEW_SQL = LANDED_RECORDS_CTE + """
SELECT line_id,
  CASE WHEN length(c_id) > 20 THEN substr(c_id, 1, 17) || '...' ELSE c_id END AS id,
  CASE WHEN length(c_name) > 20 THEN substr(c_name, 1, 17) || '...' ELSE c_name END AS name,
  CASE WHEN length(c_age) > 20 THEN substr(c_age, 1, 17) || '...' ELSE c_age END AS age
FROM (
  SELECT line_id, coalesce(CAST(id AS VARCHAR), 'null') AS c_id, coalesce(name, 'null') AS c_name,
         coalesce(CAST(age AS VARCHAR), 'null') AS c_age
  FROM records ORDER BY line_id LIMIT 20
)
"""

LANDED_VALIDATION_CTE = LANDED_RECORDS_CTE + """
, checked AS (
  SELECT *,
    CASE
      WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'malformed'
      WHEN id IS NULL OR id NOT BETWEEN -2147483648 AND 2147483647 THEN 'bad_id'
      WHEN coalesce(json_type(doc, '$.age'), 'NULL') <> 'NULL' AND age IS NULL THEN 'bad_age'
      WHEN coalesce(json_type(doc, '$.name'), 'NULL') NOT IN ('NULL', 'VARCHAR') THEN 'bad_name'
    END AS reason
  FROM records
)
"""

LANDED_REJECTED_LINES_SQL = (
    LANDED_VALIDATION_CTE
    + "SELECT line_id, file_name, line_no, value, reason FROM checked WHERE reason IS NOT NULL"
)

LANDED_ACCEPTED_USERS_SQL = (
    LANDED_VALIDATION_CTE
    + "SELECT line_id, CAST(id AS INTEGER) AS id, name, age FROM checked WHERE reason IS NULL"
)

LANDED_TYPED_LINES_SQL = LANDED_RECORDS_CTE + """
SELECT line_id, CAST(id AS INTEGER) AS id, name, CAST(age AS VARCHAR) AS age,
       CAST(id AS VARCHAR) || ',' || coalesce(name, 'null') || ',' || coalesce(CAST(age AS VARCHAR), 'null') AS line
FROM records WHERE id BETWEEN -2147483648 AND 2147483647
"""

LANDED_LINE_VALUES_SQL = "SELECT line_id, value FROM user_json"

# The schema a schema-less JSON scan infers: per field, the JSON kinds of its
# non-null values decide the type.
LANDED_INFERRED_SCHEMA_SQL = r"""
WITH lines AS (
  SELECT value FROM user_json WHERE trim(value, ' ' || chr(9) || chr(10) || chr(13)) <> ''
), docs AS (
  SELECT CASE WHEN json_valid(value) AND NOT regexp_matches(value, ',\s*[}\]]')
              AND json_type(CAST(value AS JSON)) = 'OBJECT' THEN CAST(value AS JSON) END AS doc
  FROM lines
), kinds AS (
  SELECT e.key AS field,
    CASE
      WHEN e.type = 'NULL' THEN 'VOID'
      WHEN e.type IN ('BIGINT', 'UBIGINT') THEN 'INT'
      WHEN e.type = 'DOUBLE' THEN 'FRAC'
      WHEN e.type = 'VARCHAR' THEN 'STR'
      WHEN e.type = 'ARRAY' AND NOT EXISTS (
        SELECT 1 FROM json_each(e.value) a WHERE a.type NOT IN ('VARCHAR', 'NULL')) THEN 'STRARR'
      ELSE 'OTHER'
    END AS kind
  FROM docs, json_each(docs.doc) e
  WHERE docs.doc IS NOT NULL
  UNION ALL
  SELECT '_corrupt_record', 'STR' FROM docs WHERE doc IS NULL
), per_field AS (
  SELECT field, list_filter(list(DISTINCT kind), lambda k: k <> 'VOID') AS ks FROM kinds GROUP BY field
)
SELECT field, CAST(row_number() OVER (ORDER BY field) - 1 AS INTEGER) AS position,
  CASE
    WHEN len(ks) = 0 THEN 'STRING'
    WHEN list_bool_and(list_transform(ks, lambda k: k = 'INT')) THEN 'BIGINT'
    WHEN list_bool_and(list_transform(ks, lambda k: k IN ('INT', 'FRAC'))) THEN 'DOUBLE'
    WHEN list_bool_and(list_transform(ks, lambda k: k = 'STRARR')) THEN 'ARRAY<STRING>'
    ELSE 'STRING'
  END AS type
FROM per_field
"""


# ---------------------------------------------------------------------------
# Jobs


def lines_to_parse(spark: SparkSession, base: str) -> DataFrame:
    """Landed lines, parsed where their splits are read."""
    return landed_lines(spark, base)


def records(spark: SparkSession, base: str) -> DataFrame:
    """Landed lines as user records: line_id, age, id, name."""
    return user_records(lines_to_parse(spark, base))


def register_user_view(spark: SparkSession, base: str, name: str = "user") -> DataFrame:
    """Expose the landed records as the temporary view ``name`` (replacing any
    view of that name) and return them."""
    recs = records(spark, base)
    recs.createOrReplaceTempView(name)
    return recs


def inferred_schema(spark: SparkSession, base: str) -> DataFrame:
    """The schema a JSON scan without a declared schema infers for all landed
    lines, as rows ``field, position, type``."""
    return infer_schema_table(lines_to_parse(spark, base))


def scan_with_inferred_schema(spark: SparkSession, base: str) -> DataFrame:
    """Landed lines scanned under their inferred schema, one row per non-blank
    line, with the line id in front and ``_corrupt_record`` for lines that are
    not one object."""
    return scan_inferred(lines_to_parse(spark, base))


def load_users_table(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Read every landed line under the user record schema, write the records
    as a committed users table (line_id, age, id, name) and return it."""
    root = out or new_dir(spark, "users_table")
    commit_tables(spark, root, {"users": records(spark, base)})
    return read_committed(spark, root, "users")


def ages_sql(spark: SparkSession, base: str) -> DataFrame:
    """``SELECT age FROM user`` over the landed records; duplicates kept."""
    register_user_view(spark, base)
    return spark.sql("SELECT age FROM user")


def select_all_sql(spark: SparkSession, base: str) -> DataFrame:
    """``SELECT * FROM user``: columns age, id, name in schema order."""
    records(spark, base).select("age", "id", "name").createOrReplaceTempView("user")
    return spark.sql("SELECT * FROM user")


def columns_preview(spark: SparkSession, base: str) -> DataFrame:
    """The 20 records with the smallest line id, projected to id, name, age,
    each cell as text shortened past 20 characters.

    The 20 lines are picked from the line id column; only lines at or below the
    cut-off are read whole, and just the kept lines are parsed.
    """
    lines = landed_lines(spark, base).select("line_id", "value")
    first = first_by_key(lines, "line_id", PREVIEW_ROWS, where=~is_blank("value"))
    recs = select_columns(user_records(first), ["line_id", "id", "name", "age"])
    return recs.select("line_id", *text_cells(["id", "name", "age"], CELL_WIDTH))


def prefixed_names_sql(spark: SparkSession, base: str) -> DataFrame:
    """``prefixName(name)`` for every landed record, by the registered SQL function."""
    register_user_view(spark, base)
    register_prefix_function(spark, "prefixName")
    return spark.sql("SELECT line_id, prefixName(name) AS prefixed FROM user")


def mean_age_sql(spark: SparkSession, base: str) -> DataFrame:
    """``SELECT myAvg(age) FROM user`` with ``myAvg`` a registered mergeable
    aggregate (exact total and count, truncated quotient). Exactly one row."""
    register_user_view(spark, base)
    register_aggregate(spark, "myAvg", IntegerMean())
    answer = spark.sql("SELECT myAvg(age) FROM user").toDF("avg_age")
    # A Python aggregate yields no row for an empty input; the null row keeps
    # the answer at exactly one row.
    empty = spark.sql("SELECT CAST(NULL AS BIGINT) AS avg_age")
    return answer.unionByName(empty).agg(F.max("avg_age").alias("avg_age"))


def merged_mean_age_sql(spark: SparkSession, base: str) -> DataFrame:
    """The mean of ``mean_age_sql`` for inputs of any size: each partition is folded
    into one state where it is read, and ``myAvg_merge`` merges the states. Exactly
    one row."""
    register_user_view(spark, base)
    register_aggregate(spark, "myAvg", IntegerMean())
    # The zero state gives an empty input its one row.
    return spark.sql("""
        SELECT myAvg_merge(total, count) AS avg_age FROM (
          SELECT total, count FROM myAvg_fold(TABLE(SELECT age FROM user))
          UNION ALL SELECT CAST(0 AS DECIMAL(38,0)), CAST(0 AS BIGINT))
    """)


def ages_by_position(spark: SparkSession, base: str) -> DataFrame:
    """Project records to id, name, age and read position 2 as INT; an age
    outside INT gives null and the row stays."""
    recs = records(spark, base)
    projected = select_columns(recs, ["id", "name", "age"])
    # The positional field resolves by name, so it can sit beside the line id.
    return recs.select("line_id", field_at(projected, 2, "int", alias="age_int"))


def row_texts(spark: SparkSession, base: str) -> DataFrame:
    """Every record as its row text '[age,id,name]' (null as 'null')."""
    recs = records(spark, base)
    return recs.select("line_id", row_text(["age", "id", "name"]).alias("line"))


def prefixed_names_text_folder(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Prefix every landed record's name by the registered ``prefixName`` and
    save the results as a new text folder; return the folder read back."""
    register_user_view(spark, base)
    register_prefix_function(spark, "prefixName")
    prefixed = spark.sql("SELECT prefixName(name) AS value FROM user")
    path = write_text_folder(prefixed, out or new_dir(spark, "prefixed_names"))
    return read_text_folder(spark, path)


def callback_delivery(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Hand every landed line to a per-row callback on the workers that records
    what it receives; return the record, one row per line."""
    folder = out or new_dir(spark, "delivered")
    lines = lines_to_parse(spark, base).select("line_id", "value")
    deliver(lines, FileRecorder(spark, folder, lines.schema))
    return read_recorded(spark, folder, lines.schema)


def quarantine(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Validate every landed line, write the rejected ones to a committed
    quarantine table and return it: line_id, file_name, line_no, value, reason.

    The rejected lines are unpacked from an array that is null for accepted ones.
    A filter on the reason would be pushed below the JSON parse and repeat it for
    each of its conditions.
    """
    root = out or new_dir(spark, "quarantine")
    fields = F.struct("line_id", "file_name", "line_no", "value", "reason")
    checked = validated_lines(lines_to_parse(spark, base))
    bad = checked.select(F.inline(F.when(F.col("reason").isNotNull(), F.array(fields))))
    commit_tables(spark, root, {"quarantine": bad})
    return read_committed(spark, root, "quarantine")


def _commit_validated(spark: SparkSession, base: str, root: str) -> str:
    checked = with_outcome(validated_lines(lines_to_parse(spark, base)))
    commit_tables(spark, root, {"validated": checked}, partition_by={"validated": ["outcome"]})
    return root


def ingest_users(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Ingest all landed lines: accepted lines go to the users table, rejected
    ones to the quarantine table, both committed together so a rerun after a
    failure leaves them as after one clean run. Returns the users table.

    Lines are parsed and validated once: the validated set is written as one
    table partitioned by outcome, and the two tables are its two partitions.
    """
    return users_of(spark, _commit_validated(spark, base, out or new_dir(spark, "ingest")))


def users_of(spark: SparkSession, root: str) -> DataFrame:
    """The users table of a committed ingest."""
    v = read_committed(spark, root, "validated")
    return accepted(v.where(F.col("outcome") == ACCEPTED))


def quarantine_of(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table of a committed ingest."""
    v = read_committed(spark, root, "validated")
    return rejected(v.where(F.col("outcome") == REJECTED))


def typed_lines(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Bind records to (id INT, name, age as text) by column name, write one
    'id,name,age' line per bound record as a text folder, and quarantine
    records that cannot be bound (null id or id outside INT) with their line id.

    Records are parsed and bound once into a committed table; the text folder
    and the quarantine are read from it. Returns the bound rows with their line.
    """
    root = out or new_dir(spark, "typed_lines")
    recs = records(spark, base)
    ok = bindable(recs, {"id": "int"})
    bound = recs.select(
        "line_id",
        F.when(ok, F.col("id").cast("int")).alias("id"),
        "name",
        F.col("age").cast("string").alias("age"),
        F.when(ok, F.lit("bound")).otherwise(F.lit("unbindable_id")).alias("outcome"),
    ).withColumn(
        "line", F.when(F.col("outcome") == "bound", joined_line(["id", "name", "age"]))
    )
    commit_tables(spark, root, {"bound": bound}, partition_by={"bound": ["outcome"]})
    table = read_committed(spark, root, "bound")
    good = table.where(F.col("outcome") == "bound").select("line_id", "id", "name", "age", "line")
    write_text_folder(good.select("line"), f"{root}/lines", "line")
    unbound = table.where(F.col("outcome") != "bound")
    unbound.select("line_id", F.col("outcome").alias("reason")).write.mode(
        "errorifexists"
    ).parquet(f"{root}/quarantine")
    return good
