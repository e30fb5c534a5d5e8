"""JSON Lines records: parse landed lines under a declared schema, or infer one.

Landed lines arrive as a table with one row per line (``value`` holds the text
of the line). Parsing happens per line inside the JVM with ``from_json``, so it
is a narrow, splittable step that scales with the number of input partitions
and never shuffles.

A field takes exactly the JSON values its type allows and null for anything
else: a BIGINT field takes JSON integers within BIGINT, so ``"17"`` and
``28.0`` give null, and a STRING field takes JSON strings only. The JSON parser
converts BIGINT fields that way by itself; STRING fields are parsed as VARIANT
values, which keep the JSON kind of the value, and kept only when the kind is
a string. A line that is not exactly one JSON object (an array, a cut-off line,
two objects, text behind the object, single quotes, ``NaN``, ``null``) gives null
in every field. Blank lines give no row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowsmith.session import path_on_store

# Characters JSON treats as white space between tokens; a line holding only
# these is blank and yields no record.
JSON_WHITESPACE = " \t\r\n"

# Name of the flag column that a scan adds for lines that are not one object.
CORRUPT_RECORD = "_corrupt_record"

# The user record as a JSON scan infers it from well-formed lines: fields in
# name order, each nullable.
USER_RECORD: dict[str, str] = {"age": "bigint", "id": "bigint", "name": "string"}

# JSON kinds that ``schema_of_variant`` reports, grouped by the declared SQL
# type that accepts them.
_ACCEPTED_KINDS: dict[str, tuple[str, ...]] = {
    "bigint": ("BIGINT",),
    "string": ("STRING",),
    "boolean": ("BOOLEAN",),
}

_PARSED = "__parsed"
_END = "__end"
_LINE = "__line"


def _quoted(name: str) -> str:
    """A field name as a DDL identifier; any backtick in it is doubled."""
    return "`" + name.replace("`", "``") + "`"


def is_blank(value: str | Column = "value") -> Column:
    """True for a line that is empty or holds only JSON white space."""
    col = F.col(value) if isinstance(value, str) else value
    return F.btrim(col, F.lit(JSON_WHITESPACE)) == F.lit("")


def json_kind(v: Column) -> Column:
    """The JSON kind of a parsed VARIANT value: BIGINT, STRING, DOUBLE, DECIMAL(p,s),
    BOOLEAN, ARRAY<...>, OBJECT<...>, VOID for JSON null, or null when absent."""
    return F.schema_of_variant(v)


def typed_value(v: Column, sql_type: str) -> Column:
    """The VARIANT value as ``sql_type`` when its JSON kind is one that type takes,
    else null. Integers outside BIGINT are decimals in a VARIANT, so they give null."""
    kinds = _ACCEPTED_KINDS.get(sql_type.lower())
    if kinds is None:
        raise ValueError(f"unsupported record field type: {sql_type}")
    return F.when(json_kind(v).isin(*kinds), F.variant_get(v, "$", sql_type))


def parse_object(value: Column, fields: str | None = None) -> Column:
    """The line as a struct of ``fields`` (DDL), or as a map of VARIANTs, if it is
    exactly one JSON object; null for any other line.

    A JSON parser stops at the end of the first value, and would take a line with
    more text behind it. So each line is parsed as the first of two elements of an
    array; the second holds the line's own hash. If it isn't found there, the line
    held more, or less, than one value.
    """
    end = F.xxhash64(value)
    element = f"struct<{fields}, {_END} bigint>" if fields else "map<string, variant>"
    pair = F.from_json(
        F.concat(F.lit("["), value, F.lit(f',{{"{_END}":'), end.cast("string"), F.lit("}]")),
        f"array<{element}>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )

    def first(parsed: Column) -> Column:
        found = F.get(parsed, F.lit(1))[_END]
        if not fields:
            found = F.try_variant_get(found, "$", "bigint")
        return F.when((F.size(parsed) == 2) & (found == end), F.get(parsed, F.lit(0)))

    # Inside the transformation the parsed pair is a variable, so it is parsed once.
    return F.transform(F.array(pair), first)[0]


def parse_variants(value: Column, fields: Sequence[str]) -> Column:
    """The line as a struct of VARIANT fields, so that no value can fail conversion;
    null exactly for lines that are not one JSON object."""
    return parse_object(value, ", ".join(f"{_quoted(f)}: variant" for f in fields))


# Declared types that the JSON parser itself converts exactly as a record
# field must: BIGINT takes JSON integers within BIGINT and nothing else, and a
# value that does not convert becomes null while the rest of the line is kept.
_NATIVE_TYPES = {"bigint", "boolean"}


def parse_records(
    lines: DataFrame,
    record: Mapping[str, str] = USER_RECORD,
    keep: Sequence[str] = ("line_id",),
    value_col: str = "value",
) -> DataFrame:
    """Records of the declared ``record`` schema, one per non-blank line.

    ``keep`` names the line columns copied in front of the record fields (the
    line id by default). Fields follow ``record``'s order. BIGINT fields are
    converted by the JSON parser directly; other fields are parsed as VARIANT
    values and kept only when their JSON kind is one their type takes (a
    STRING field takes JSON strings, not the text of a number or an array).
    """
    types = {f: t.lower() for f, t in record.items()}
    ddl = ", ".join(
        f"{_quoted(f)}: {t if t in _NATIVE_TYPES else 'variant'}" for f, t in types.items()
    )
    parsed = lines.where(~is_blank(value_col)).select(
        *keep, parse_object(F.col(value_col), ddl).alias(_PARSED)
    )
    fields = []
    for f, t in types.items():
        raw = F.col(_PARSED).getField(f)
        fields.append((raw if t in _NATIVE_TYPES else typed_value(raw, t)).alias(f))
    return parsed.select(*keep, *fields)


def user_records(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Landed user lines as user records ``age, id, name``, one per non-blank line."""
    return parse_records(lines, USER_RECORD, keep=keep)


# ---------------------------------------------------------------------------
# Schema inference


_KINDS = "kinds"


def _line_field_kinds(obj: Column) -> Column:
    """Per line, an array of (field, kind) pairs from the line parsed as a map:
    one per top-level key of an object line, or a single (_corrupt_record,
    STRING) for any other line (a null map)."""
    per_key = F.transform(
        F.map_entries(obj),
        lambda e: F.struct(e["key"].alias("field"), _coarse_kind(json_kind(e["value"])).alias("kind")),
    )
    corrupt = F.array(
        F.struct(F.lit(CORRUPT_RECORD).alias("field"), F.lit("STRING").alias("kind"))
    )
    return F.when(obj.isNull(), corrupt).otherwise(per_key)


def _coarse_kind(kind: Column) -> Column:
    """The kinds inference tells apart, from a fixed, small vocabulary: an
    object's kind spells out its whole schema, so objects (and arrays of
    anything but strings) are folded into one kind each and a field's set of
    kinds stays small however varied its values are."""
    return (
        F.when(kind.startswith("OBJECT"), F.lit("OBJECT"))
        .when(kind.isin("ARRAY<STRING>", "ARRAY<VOID>"), kind)
        .when(kind.startswith("ARRAY"), F.lit("ARRAY"))
        .when(kind.startswith("DECIMAL"), F.lit("DECIMAL"))
        .otherwise(kind)
    )


def _merged_type(kinds: Column) -> Column:
    """Spark's JSON inference rule over the set of kinds a field held.

    Nulls do not count. All integers give BIGINT; numbers with some non-integer
    give DOUBLE; arrays of strings give ARRAY<STRING>; strings, mixed kinds and
    fields that were only ever null give STRING.
    """
    ks = F.filter(kinds, lambda k: k != F.lit("VOID"))
    numeric = F.forall(ks, lambda k: k.isin("BIGINT", "DOUBLE", "FLOAT", "DECIMAL"))
    string_arrays = F.forall(ks, lambda k: k.isin("ARRAY<STRING>", "ARRAY<VOID>"))
    return (
        F.when(F.size(ks) == 0, F.lit("STRING"))
        .when(F.forall(ks, lambda k: k == F.lit("BIGINT")), F.lit("BIGINT"))
        .when(numeric, F.lit("DOUBLE"))
        .when(string_arrays, F.lit("ARRAY<STRING>"))
        .otherwise(F.lit("STRING"))
    )


def infer_schema_table(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """The schema a JSON scan without a declared schema infers, as a table of
    ``field, position, type``.

    Every line contributes its (field, kind) pairs; a grouped aggregate with a
    map-side partial step reduces them to the set of kinds per field, so only
    one small row per field and partition crosses the shuffle. Positions number
    the fields from 0 in code-point order of the name, as the scan sorts them.
    """
    # The parse gets a projection of its own, so each line is parsed once
    # although the pairs refer to the parsed map twice.
    maps = lines.where(~is_blank(value_col)).select(
        parse_object(F.col(value_col)).alias("obj")
    )
    pairs = maps.select(F.explode(_line_field_kinds(F.col("obj"))).alias("fk"))
    per_field = pairs.groupBy(F.col("fk.field").alias("field")).agg(
        F.collect_set("fk.kind").alias(_KINDS)
    )
    # One row per distinct top-level key: the width of the schema, not of the data.
    order = F.row_number().over(_field_order()) - 1
    return per_field.select(
        "field",
        order.cast("int").alias("position"),
        _merged_type(F.col(_KINDS)).alias("type"),
    )


def _field_order():
    from pyspark.sql import Window

    return Window.orderBy(F.col("field"))


def inferred_struct(lines: DataFrame, value_col: str = "value") -> StructType:
    """The inferred schema as a StructType, fields in position order.

    Only the schema (one row per field) reaches the driver.
    """
    rows = infer_schema_table(lines, value_col).orderBy("position").collect()
    ddl = ", ".join(f"{_quoted(r['field'])} {r['type']}" for r in rows)
    return StructType.fromDDL(ddl) if ddl else StructType([])


def scan_inferred(
    lines: DataFrame,
    keep: Sequence[str] = ("line_id",),
    value_col: str = "value",
    schema: StructType | None = None,
) -> DataFrame:
    """Scan lines with an inferred schema, one row per non-blank line.

    Fields follow the inferred schema and convert values as a schema-less JSON
    scan does; ``_corrupt_record`` holds the text of lines that are not one
    object when any such line exists. Pass ``schema`` to skip the inference pass.
    """
    if schema is None:
        schema = inferred_struct(lines, value_col)
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_RECORD}
    line = F.col(value_col)
    objects = lines.where(~is_blank(value_col)).select(
        *keep, line.alias(_LINE), F.when(parse_object(line).isNotNull(), line).alias(_PARSED)
    )
    parsed = objects.select(*keep, _LINE, F.from_json(_PARSED, schema, options).alias(_PARSED))
    fields = {n: F.col(_PARSED).getField(n) for n in schema.names}
    if CORRUPT_RECORD in fields:
        fields[CORRUPT_RECORD] = F.when(F.col(_PARSED).isNull(), F.col(_LINE)).otherwise(fields[CORRUPT_RECORD])
    return parsed.select(*keep, *[c.alias(n) for n, c in fields.items()])


def read_json_lines(
    spark: SparkSession, path: str | list[str], record: Mapping[str, str] | None = None, file_name: str | None = None
) -> DataFrame:
    """The records of JSON Lines files: one row per non-blank line.

    ``path`` is a file, a folder with all files below it, a pattern or a list of
    them; a missing one raises ``PATH_NOT_FOUND``. ``record`` declares the fields and
    their types, as in ``parse_records``; without it a first pass infers them.
    ``file_name`` names a column for each file's path below ``path``, then one folder.
    """
    lines, keep = spark.read.text(path, lineSep="\n", recursiveFileLookup=True), []
    if file_name is not None:
        # File metadata holds a URI, whose escapes url_decode undoes; it would take a plus sign for a space.
        whole = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
        below = len(path_on_store(spark, path).rstrip("/")) + 2
        name = F.substring(F.regexp_replace(whole, "^[^:/]+:(//[^/]*)?", ""), below, 2**31 - 1)
        lines, keep = lines.select("value", name.alias(file_name)), [file_name]
    if record is None:
        return scan_inferred(lines, keep=keep)
    return parse_records(lines, record, keep=keep)
