"""Validate landed user JSON lines against the typed user record.

A single ``from_json`` pass per line yields every field as a VARIANT, or null for
a line that is not one object; the checks below only look at JSON kinds, so the
whole validation is one narrow projection with no Python and no shuffle.

A non-blank line is rejected with the first reason that applies:

* ``malformed``: the line is not one JSON object;
* ``bad_id``: ``id`` is absent, null, not a JSON integer, or outside INT;
* ``bad_age``: ``age`` is present, not null and not a JSON integer in BIGINT;
* ``bad_name``: ``name`` is present, not null and not a JSON string.

Blank lines are skipped, never rejected. Other keys are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.operators.projections import INTEGRAL_RANGES
from rowsmith.sources.json_lines import is_blank, json_kind, parse_variants

# Rejection reasons, in the order they are checked.
MALFORMED = "malformed"
BAD_ID = "bad_id"
BAD_AGE = "bad_age"
BAD_NAME = "bad_name"

LANDED_COLUMNS = ("line_id", "file_name", "line_no", "value")
_P = "__p"


def _present_but_not(kind: Column, *allowed: str) -> Column:
    """A key that is present with a non-null value of a kind outside ``allowed``."""
    return kind.isNotNull() & (kind != F.lit("VOID")) & ~kind.isin(*allowed)


def validated_lines(lines: DataFrame, keep: Sequence[str] = LANDED_COLUMNS) -> DataFrame:
    """Every non-blank line with its typed fields and rejection ``reason``
    (null for an accepted line): ``keep`` columns, then id INT, name, age
    BIGINT, reason.

    Three narrow projections: parse, then the JSON kind of each field, then
    typed values and the reason. Each kind is computed once per line; Spark
    keeps the projections apart rather than repeat a costly expression.
    """
    parsed = lines.where(~is_blank("value")).select(
        *keep, parse_variants(F.col("value"), ["age", "id", "name"]).alias(_P)
    )
    kinds = parsed.select(
        *keep,
        F.col(_P).isNull().alias("_malformed"),
        *[F.col(f"{_P}.{f}").alias(f"_{f}") for f in ("id", "age", "name")],
        *[json_kind(F.col(f"{_P}.{f}")).alias(f"_{f}_kind") for f in ("id", "age", "name")],
    )
    lo, hi = INTEGRAL_RANGES["int"]
    typed = kinds.select(
        *keep,
        "_malformed",
        "_age_kind",
        "_name_kind",
        F.when(F.col("_id_kind") == "BIGINT", F.variant_get("_id", "$", "bigint")).alias("_id_long"),
        F.when(F.col("_age_kind") == "BIGINT", F.variant_get("_age", "$", "bigint")).alias("age"),
        F.when(F.col("_name_kind") == "STRING", F.variant_get("_name", "$", "string")).alias("name"),
    )
    id_long = F.col("_id_long")
    reason = (
        F.when(F.col("_malformed"), F.lit(MALFORMED))
        .when(id_long.isNull() | ~id_long.between(lo, hi), F.lit(BAD_ID))
        .when(_present_but_not(F.col("_age_kind"), "BIGINT"), F.lit(BAD_AGE))
        .when(_present_but_not(F.col("_name_kind"), "STRING"), F.lit(BAD_NAME))
    )
    return typed.select(
        *keep,
        F.when(id_long.between(lo, hi), id_long.cast("int")).alias("id"),
        "name",
        "age",
        reason.alias("reason"),
    )


def accepted_lines(lines: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Only the valid lines: ``keep`` columns, then id INT, name, age BIGINT.

    They are unpacked from an array that is null for the others. A filter on the
    reason would be pushed below the JSON parse and repeat it for each condition.
    """
    fields = F.struct(*keep, "id", "name", "age")
    return validated_lines(lines, keep).select(F.inline(F.when(F.col("reason").isNull(), F.array(fields))))


ACCEPTED = "accepted"
REJECTED = "rejected"


def with_outcome(validated: DataFrame) -> DataFrame:
    """Tag validated lines with ``outcome`` (accepted or rejected) so one write
    partitioned by it holds the users table and the quarantine table side by
    side. Accepted lines drop their raw text, which only the quarantine keeps."""
    ok = F.col("reason").isNull()
    return validated.withColumn("value", F.when(~ok, F.col("value"))).withColumn(
        "outcome", F.when(ok, F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Accepted lines as users: line_id, id INT, name, age BIGINT.

    Apply it to written, validated lines. On lines still being parsed the
    optimizer pushes the reason filter below the parse and parses once per
    condition, so jobs write ``with_outcome`` partitioned and read a partition.
    """
    return validated.where(F.col("reason").isNull()).select("line_id", "id", "name", "age")


def rejected(validated: DataFrame) -> DataFrame:
    """Rejected lines: line_id, file_name, line_no, value, reason (apply it to
    written, validated lines, as with ``accepted``)."""
    return validated.where(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "value", "reason"
    )
