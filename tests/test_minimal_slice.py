"""Six user records as JSON Lines, through the view, SQL functions and aggregate.

The lines are made up for the test, with uneven spacing as typed by hand.
"""

import pytest
from pyspark.errors import PySparkException

from rowsmith.functions.registry import register_prefix_function
from rowsmith.operators.aggregates import IntegerMean, register_aggregate
from rowsmith.sources.json_lines import scan_inferred, user_records
from rowsmith.sources.tables import read_table

LINES = [
    '{"id":11, "name":"Nadia", "age":41}',
    '{ "id":12, "age":17, "name":"Orrin Vale" }',
    '{"age": 63,"id": 13,"name": "Pelle"}',
    '{"id": 14, "name": "Quill", "age": 55}',
    '{"name": "Rosa", "id": 15, "age": 17}',
    '{"id": 16,  "name": "Sven",  "age": 29}',
]


@pytest.fixture
def users(spark):
    lines = spark.createDataFrame(list(enumerate(LINES)), "line_id long, value string")
    recs = user_records(lines)
    recs.createOrReplaceTempView("user")
    return recs, lines


def test_scan_infers_sorted_columns(users):
    _, lines = users
    scanned = scan_inferred(lines, keep=())
    assert scanned.columns == ["age", "id", "name"]
    assert dict(scanned.dtypes) == {"age": "bigint", "id": "bigint", "name": "string"}


def test_select_age_keeps_duplicates(spark, users):
    ages = sorted(r.age for r in spark.sql("SELECT age FROM user").collect())
    assert ages == [17, 17, 29, 41, 55, 63]


def test_prefix_function_in_sql(spark, users):
    register_prefix_function(spark, "prefixName")
    got = [r[0] for r in spark.sql("SELECT prefixName(name) FROM user ORDER BY id").collect()]
    assert got == ["Name:Nadia", "Name:Orrin Vale", "Name:Pelle", "Name:Quill", "Name:Rosa", "Name:Sven"]


def test_custom_mean_in_sql(spark, users):
    register_aggregate(spark, "myAvg", IntegerMean())
    assert spark.sql("SELECT myAvg(age) FROM user").first()[0] == 37
    folded = spark.sql("SELECT myAvg_merge(total, count) FROM myAvg_fold(TABLE(SELECT age FROM user))")
    assert folded.first()[0] == 37


def test_missing_table_path_is_an_error(spark, tmp_path):
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        read_table(spark, str(tmp_path), "no_such_table")
