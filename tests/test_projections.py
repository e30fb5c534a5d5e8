import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rowsmith.operators.projections import (
    add_constant,
    bind_record,
    field_at,
    map_values,
    select_columns,
    to_null,
)
from rowsmith.sources.collections import distribute

USERS = [(41, 11, "Nadia"), (17, 12, "Orrin Vale"), (63, 13, "Pelle"), (55, 14, "Quill"), (17, 15, "Rosa")]


@pytest.fixture
def users(spark):
    return spark.createDataFrame(USERS, "age long, id long, name string")


def test_select_columns_reorders(users):
    out = select_columns(users, ["id", "name", "age"])
    assert out.columns == ["id", "name", "age"]
    assert out.collect()[0] == (11, "Nadia", 41)


def test_field_by_position_after_projection(users):
    projected = select_columns(users, ["id", "name", "age"])
    got = [r[0] for r in projected.select(field_at(projected, 2, "int")).collect()]
    assert got == [41, 17, 63, 55, 17]
    assert dict(projected.select(field_at(projected, 2, "int")).dtypes)["age"] == "int"


def test_field_by_position_out_of_range_gives_null(spark):
    df = spark.createDataFrame([(1, "a", 3000000000)], "id long, name string, age long")
    assert df.select(field_at(df, 2, "int")).first()[0] is None


def test_typed_records_bind_by_name(users):
    out = bind_record(users, {"id": "int", "name": "string", "age": "string"})
    assert out.dtypes == [("id", "int"), ("name", "string"), ("age", "string")]
    assert out.collect()[0] == (11, "Nadia", "41")


def test_typed_records_overflow_fails(spark):
    df = spark.createDataFrame([(1, 3000000000, "x")], "age long, id long, name string")
    with pytest.raises(PySparkException, match="CAST_OVERFLOW"):
        bind_record(df, {"id": "int", "name": "string", "age": "string"}).collect()


def test_typed_records_missing_column_is_named(spark):
    df = spark.createDataFrame([(1, 2)], "age long, id long")
    with pytest.raises(ValueError, match="name"):
        bind_record(df, {"id": "int", "name": "string", "age": "string"})


def test_add_two_and_null_map(spark):
    ints = distribute(spark, [1, 2, 3, 4, None], "int")
    got = ints.select("pos", add_constant("value", 2).alias("value")).orderBy("pos").collect()
    assert [r.value for r in got] == [3, 4, 5, 6, None]
    assert dict(ints.select(to_null(ints, "value")).dtypes)["value"] == "int"
    assert ints.select(to_null(ints, "value")).where(F.col("value").isNotNull()).count() == 0


def test_add_two_overflow_fails(spark):
    ints = distribute(spark, [2147483647], "int")
    with pytest.raises(PySparkException, match="ARITHMETIC_OVERFLOW"):
        ints.select(add_constant("value", 2)).collect()


def test_map_function_is_lazy_and_typed(spark):
    ints = distribute(spark, [1, 2, 3, 4], "int")

    def explode(v):
        raise RuntimeError("must not run without an action")

    lazy = map_values(ints, explode, "string")  # no action: nothing runs
    assert dict(lazy.dtypes)["value"] == "string"
    out = map_values(ints, lambda v: f"#{v + 2}", "string").orderBy("pos")
    assert [r.value for r in out.collect()] == ["#3", "#4", "#5", "#6"]
    native = map_values(ints, lambda c: c * 10)
    assert [r.value for r in native.orderBy("pos").collect()] == [10, 20, 30, 40]


def test_overflow_errors_do_not_depend_on_ansi_mode(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        ints = distribute(spark, [2147483647], "int")
        with pytest.raises(PySparkException, match="ARITHMETIC_OVERFLOW"):
            ints.select(add_constant("value", 2)).collect()
        users = spark.createDataFrame([(1, 3000000000, "x")], "age long, id long, name string")
        with pytest.raises(PySparkException, match="CAST_OVERFLOW"):
            bind_record(users, {"id": "int", "name": "string", "age": "string"}).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
