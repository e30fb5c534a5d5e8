"""Parsing of JSON Lines under a declared schema and schema inference.

The lines below are made up for the tests; several are deliberately broken.
"""

import pytest
from pyspark.errors import AnalysisException

from rowsmith.operators.validation import validated_lines
from rowsmith.session import new_dir
from rowsmith.sources.json_lines import infer_schema_table, read_json_lines, scan_inferred, user_records

LINES = [
    '{"name":"Nadia", "id":11, "age":41}',
    "",
    "   ",
    '{"id":"17","name":"B","age":28.0}',
    '{"id":3000000000,"name":"\\u5b15x","age":9007199254740993}',
    "[1660, 48]",
    '{"age":56,"id":1151,}',
    '{"id":5,"name":123,"age":null}',
    '{"id":5,"name":["a"],"age":9223372036854775808}',
    '{"name":"x\\ny","id":-1}',
    '{"id": 1',
    "null",
    '{"id":2,"age":-1, "tags":["a","b"], "email":"e"}',
    "\t",
    '{ "name": "  Toik\\t", "id": 6 }',
]


@pytest.fixture
def lines(spark):
    rows = [(i, "f.jsonl", i + 1, v) for i, v in enumerate(LINES)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, value string")


def test_records_take_only_matching_json_kinds(lines):
    got = {r.line_id: (r.age, r.id, r.name) for r in user_records(lines).collect()}
    assert 1 not in got and 2 not in got and 13 not in got  # blank lines give no row
    assert got[0] == (41, 11, "Nadia")
    assert got[3] == (None, None, "B")  # "17" and 28.0 are not JSON integers
    assert got[4] == (9007199254740993, 3000000000, "嬕x")
    assert got[5] == (None, None, None)  # an array is not an object
    assert got[6] == (None, None, None)  # trailing comma
    assert got[7] == (None, 5, None)  # a number is not a name
    assert got[8] == (None, 5, None)  # integer beyond BIGINT gives null
    assert got[9] == (None, -1, "x\ny")
    assert got[10] == (None, None, None)  # cut off
    assert got[11] == (None, None, None)
    assert got[14] == (None, 6, "  Toik\t")  # spaces and escapes kept
    assert len(got) == len(LINES) - 3


def test_schema_inference_follows_scan_rules(lines):
    rows = {r.field: (r.position, r.type) for r in infer_schema_table(lines).collect()}
    assert rows == {
        "_corrupt_record": (0, "STRING"),
        "age": (1, "DOUBLE"),
        "email": (2, "STRING"),
        "id": (3, "STRING"),
        "name": (4, "STRING"),
        "tags": (5, "ARRAY<STRING>"),
    }


def test_schema_inference_integers_only(spark):
    df = spark.createDataFrame([(0, '{"a": 1, "b": null}'), (1, '{"a": -5}')], "line_id long, value string")
    rows = {r.field: (r.position, r.type) for r in infer_schema_table(df).collect()}
    assert rows == {"a": (0, "BIGINT"), "b": (1, "STRING")}


def test_schema_inference_arrays_and_nulls(spark):
    rows = [(0, '{"a": 1, "b": null, "c": []}'), (1, '{"a": 2.5, "c": ["x", null]}'), (2, "[1]")]
    df = spark.createDataFrame(rows, "line_id long, value string")
    got = {r.field: (r.position, r.type) for r in infer_schema_table(df).collect()}
    assert got == {
        "_corrupt_record": (0, "STRING"),
        "a": (1, "DOUBLE"),
        "b": (2, "STRING"),
        "c": (3, "ARRAY<STRING>"),
    }


def test_scan_inferred_keeps_every_non_blank_line(lines):
    out = scan_inferred(lines)
    assert out.count() == len(LINES) - 3
    assert "_corrupt_record" in out.columns


def test_validation_reasons(lines):
    got = {r.line_id: r.reason for r in validated_lines(lines).collect()}
    assert got[0] is None
    assert got[3] == "bad_id"
    assert got[4] == "bad_id"  # outside INT
    assert got[5] == "malformed"
    assert got[6] == "malformed"
    assert got[7] == "bad_name"
    assert got[8] == "bad_age"
    assert got[9] is None
    assert got[10] == "malformed"
    assert got[11] == "malformed"
    assert got[12] is None
    assert got[14] is None
    assert 1 not in got and 2 not in got and 13 not in got


def test_scan_inferred_with_unusual_keys(spark):
    # Made-up lines whose keys need quoting.
    rows = [(0, '{"a`b": 1, "c d": "x", "Ü": 2}'), (1, '{"a`b": 3}')]
    df = spark.createDataFrame(rows, "line_id long, value string")
    out = scan_inferred(df).orderBy("line_id")
    assert out.columns == ["line_id", "a`b", "c d", "Ü"]
    assert [tuple(r) for r in out.collect()] == [(0, 1, "x", 2), (1, 3, None, None)]


# Made-up lines that a lenient parser takes for one object.
NOT_ONE_OBJECT = [
    '{"id":1}{"id":2,"more":3}',
    '{"id":1},{"id":2}',
    '{"id":1} x',
    "{'id':1}",
    '{"id":NaN}',
    '{"id":1}] x',
    '{"id":1},{"__end":5}] x',
    '[{"id":1}]',
]


def test_only_exactly_one_object_counts(spark):
    rows = [(i, "f", i, v) for i, v in enumerate([*NOT_ONE_OBJECT, ' {"id":1} '])]
    df = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, value string")
    last = len(NOT_ONE_OBJECT)
    assert {r.line_id: r.id for r in user_records(df).collect()} == {**dict.fromkeys(range(last)), last: 1}
    reasons = {r.line_id: r.reason for r in validated_lines(df).collect()}
    assert reasons == {**dict.fromkeys(range(last), "malformed"), last: None}
    assert [r.field for r in infer_schema_table(df).orderBy("position").collect()] == ["_corrupt_record", "id"]
    scanned = {r.line_id: (r._corrupt_record, r.id) for r in scan_inferred(df).collect()}
    assert scanned == {**{i: (v, None) for i, v in enumerate(NOT_ONE_OBJECT)}, last: (None, 1)}


def test_read_json_lines_files(spark):
    path = new_dir(spark, "json_lines")
    made_up = [('{"id": 1, "name": "Ada\\rB"}',), ("",), ('{"id": 2, "size": 1.5}',)]
    spark.createDataFrame(made_up, "value string").coalesce(1).write.text(path)
    inferred = read_json_lines(spark, path)
    assert inferred.columns == ["id", "name", "size"]
    assert sorted(map(tuple, inferred.collect())) == [(1, "Ada\rB", None), (2, None, 1.5)]
    declared = read_json_lines(spark, path, {"name": "string", "id": "bigint"})
    assert sorted(declared.collect(), key=lambda r: r.id) == [("Ada\rB", 1), (None, 2)]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_json_lines(spark, path + "_missing")
