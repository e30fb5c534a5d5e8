from pyspark.sql import functions as F

from rowsmith.functions.text import as_text, joined_line, prefixed, row_text, shorten


def test_prefix_and_null_rendering(spark):
    df = spark.createDataFrame([("Nadia",), (None,), ("",)], "name string")
    got = [r[0] for r in df.select(prefixed("name")).collect()]
    assert got == ["Name:Nadia", "Name:null", "Name:"]


def test_record_line_has_no_quoting(spark):
    df = spark.createDataFrame([(7, None, 30), (8, "a,b", 30), (9, "x\ny", None)], "id long, name string, age long")
    got = [r[0] for r in df.select(joined_line(["id", "name", "age"])).collect()]
    assert got == ["7,null,30", "8,a,b,30", "9,x\ny,null"]


def test_row_text_follows_column_order(spark):
    df = spark.createDataFrame([(41, 11, "Nadia"), (None, 2, None)], "age long, id long, name string")
    got = [r[0] for r in df.select(row_text(df.columns)).collect()]
    assert got == ["[41,11,Nadia]", "[null,2,null]"]


def test_shorten_counts_code_points(spark):
    twenty = "a" * 20
    rows = [(twenty,), (twenty + "b",), ("é" * 21,), ("😀" * 21,), (None,), ("line\nbreak",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(shorten("t")).collect()]
    assert got == [twenty, "a" * 17 + "...", "é" * 17 + "...", "😀" * 17 + "...", None, "line\nbreak"]


def test_as_text_numbers_in_decimal(spark):
    df = spark.createDataFrame([(9223372036854775807,), (-1,), (None,)], "v long")
    assert [r[0] for r in df.select(as_text(F.col("v"))).collect()] == [
        "9223372036854775807",
        "-1",
        "null",
    ]
