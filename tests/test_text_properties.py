"""Text rendering equals a plain-Python rendering for any values."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rowsmith.functions.text import joined_line, prefixed, row_text, shorten

names = st.one_of(st.none(), st.text(max_size=30), st.sampled_from(["", " a ", "a,b", "x\ny", "é", "😀" * 25]))
ints = st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1))


def java_text(v):
    return "null" if v is None else str(v)


def short(s):
    return s if s is None or len(s) <= 20 else s[:17] + "..."


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(ints, ints, names), min_size=1, max_size=40))
def test_rendering_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "age long, id long, name string")
    out = df.select(
        prefixed("name").alias("p"),
        joined_line(["id", "name", "age"]).alias("line"),
        row_text(["age", "id", "name"]).alias("row"),
        shorten("name").alias("short"),
    ).collect()
    for (age, id_, name), got in zip(rows, out):
        assert got.p == "Name:" + java_text(name)
        assert got.line == ",".join(java_text(v) for v in (id_, name, age))
        assert got.row == "[" + ",".join(java_text(v) for v in (age, id_, name)) + "]"
        assert got.short == short(name)
